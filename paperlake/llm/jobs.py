"""The operators of this package applied to the whole tables of a folder, with production parameters.

Each job takes ``(spark, folder)``, reads ``<folder>/<table>.parquet`` and returns one row for each row of the table
it is about. Tokenizer files are looked for in ``TOKENIZER_DIR`` unless a path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake.llm import byte_bpe, exact_dedup, importance_sample, katz_model, licence_scan, quality_model, shingle_join, source_mix, token_files, url_rules, vector_blocks, whitening
from paperlake.session import scratch_path

# A score from which on a document is good enough.
QUALITY_BAR = 0.7
# Text that a Python worker gets at a time; an executor holds several copies of it for each core.
BATCH_BYTES = 8 << 20


def use_small_batches(spark: SparkSession) -> None:
    """Bounds what long texts take up on their way to Python workers and back; results don't depend on it."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_small_batches(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold by the CRC-32 of its id; a null id is in none."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their five-word shingles: doc_id, n_shingles, component_id."""
    return shingle_join.document_components(_table(spark, folder, "documents"))


def token_file_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token files and reads them back: doc_id, start, n_tokens, ids_crc32."""
    path = scratch_path(spark, "token-files")
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        token_files.write_token_files(_table(spark, folder, "documents"), file.read(), path)
    return token_files.document_checksums(spark, path)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mixes all documents by source: doc_id, size, source_size, target and taken, in words."""
    path = scratch_path(spark, "document-sizes")
    _table(spark, folder, "documents").select("doc_id", "source", source_mix.word_count(F.col("text")).alias("size")).write.parquet(path)
    sized = spark.read.parquet(path).withColumn("sources", F.array("source"))
    mix = source_mix.Mix(sized)
    sources = mix.source_table(spark).withColumnRenamed("source", "name")
    rows = mix.copies(sized).join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name")))
    return rows.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents: doc_id, keep_id, group_size, kept, text_sha256."""
    return exact_dedup.duplicate_groups(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Scores all documents with a model fitted on three of four folds: doc_id, held_out, score, predicted."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False))
    model = quality_model.fit_documents(docs, _table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_model.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_BAR).cast("int"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every 20th vector: query_id, rank, vec_id, score."""
    vectors = _table(spark, folder, "embeddings")
    return vector_blocks.nearest_vectors(vectors.where("vec_id % 20 = 0"), vectors, 20)


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Scores all documents with a language model learned from six of seven folds: doc_id, held_out, token counts, base_score, score."""
    docs = _table(spark, folder, "documents")
    return katz_model.score_documents(docs.select("doc_id", "text", (F.coalesce(fold(F.col("doc_id"), 7), F.lit(0)) != 2).alias("learn")))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Judges the address of every page: page_id, host, path, rule, verdict, strict_hits, soft_hits."""
    return url_rules.judge_urls(_table(spark, folder, "pages"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes and decodes all documents: doc_id, n_tokens, ids_sha256, decoded_sha256."""
    encoded = byte_bpe.encode_documents(_table(spark, folder, "documents"), byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")))
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draws a tenth of all documents, by likeness to the benchmark texts: doc_id, n_features, weight, score, rank."""
    return importance_sample.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings along their 16 leading components: vec_id, component, n, deviation, whitened, explained, identity_error."""
    return whitening.whiten(_table(spark, folder, "embeddings"))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licences in all documents: doc_id, n_words, n_base, first_word and last_word of their names, base_labels, labels, score.

    The score is the largest share of a licence text that a document covers, and 1 if it names a licence.
    """
    found = licence_scan.scan_licences(_table(spark, folder, "documents"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    word, named = F.col("mentions.word"), F.size("mentions") > 0
    return found.select(
        "doc_id", "n_words", F.size("mentions").cast("long").alias("n_base"), F.array_min(word).alias("first_word"), F.array_max(word).alias("last_word"),
        joined(F.col("mentions.label")).alias("base_labels"), joined(F.concat("mentions.label", "spans.label")).alias("labels"),
        F.when(named, 1.0).otherwise(F.coalesce(F.array_max("spans.share"), F.lit(0.0))).alias("score"))
