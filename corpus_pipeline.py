"""From raw documents to token ids: the stages that prepare a training corpus, one after the other.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame: the documents that it leaves, with all their columns, and from the
last stage the encoded documents. Stages are stored in between, so a lost executor costs no more than a part of one stage.

A null text counts as an empty one, and all empty texts as copies of each other. Documents with a null doc_id take part in every stage but
that of near copies, which they pass. Repeated rows are exact copies. An empty table passes through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake.llm import byte_bpe, exact_dedup, jobs, quality_model, shingle_join, source_mix
from paperlake.session import scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that a classifier, fitted on the labelled ones among them, scores below the bar. If none has a label, all stay."""
    jobs.use_small_batches(spark)
    model = quality_model.fit_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    if quality_model.is_blank(model):
        return docs
    return docs.where(quality_model.quality_score(F.col("text"), model) >= jobs.QUALITY_BAR)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each text."""
    jobs.use_small_batches(spark)
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group that shares most of its shingles."""
    jobs.use_small_batches(spark)
    return shingle_join.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes documents of each source up to its target; one that is taken twice has two rows. Documents without words stay as they are."""
    about = ["doc_id", source_mix.word_count(F.col("text")).alias("size"), F.array("source").alias("sources")]
    path = scratch_path(spark, "document-sizes")
    docs.select(*about).write.parquet(path)
    mix = source_mix.Mix(spark.read.parquet(path))
    # Whole documents travel in a column of their own, so none of theirs can clash with the plan's.
    taken = mix.copies(docs.select(F.struct("*").alias("document"), *about)).where("copies > 0")
    return taken.select("document", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("document.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encodes the texts and checks the way back: doc_id, n_tokens, ids_sha256, decoded_sha256 and the token ids of each row."""
    jobs.use_small_batches(spark)
    return byte_bpe.encode_documents(docs, byte_bpe.read_ranks(jobs.tokenizer_file("byte_bpe_50k.tiktoken")))


STAGES = [
    ("quality", keep_good_documents),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
