"""The stages that prepare a corpus, on small tables with odd rows. Texts and labels are made up for the test."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, sources string, copies string, copy string"


def document(doc_id, text, source="a"):
    return (doc_id, text, "en", source, len(text or ""), "s", "t", "c", "d")


@pytest.fixture(scope="module")
def documents():
    random.seed(3)
    words = [f"word{i}" for i in range(300)]
    texts = [" ".join(random.choices(words, k=60)) for _ in range(30)]
    rows = [document(i, text, "ab"[i % 2]) for i, text in enumerate(texts)]
    rows += [document(100, texts[0].upper()), document(101, texts[1] + " more"), document(1, texts[1]), document(102, None), document(103, ""), document(None, texts[2] + " x", None), document(104, "one")]
    return rows


def write(spark, folder, rows, labels):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet")


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_columns_and_take_odd_rows(spark, tmp_path, documents, name, stage):
    docs = write(spark, tmp_path, documents, [(i, int(i % 3 > 0), 0) for i in range(30)] + [(None, 1, 0), (2, None, None)])
    left = stage(spark, docs, str(tmp_path))
    assert left.schema.simpleString() == docs.schema.simpleString()
    kept = [tuple(row) for row in left.collect()]
    assert set(kept) <= set(documents)
    if name == "exact copies":
        # Of equal texts the largest doc_id stays, also of the null and the empty one.
        assert len(kept) == len(documents) - 3 and {row[0] for row in kept if not row[1]} == {103}
    if name == "near copies":
        assert [row[0] for row in kept if (row[1] or "").startswith(documents[1][1])] == [1, 1]
    assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0


def test_nothing_is_dropped_without_labels(spark, tmp_path, documents):
    docs = write(spark, tmp_path, documents, [(9999, 0, 0)])
    assert corpus_pipeline.keep_good_documents(spark, docs, str(tmp_path)).count() == len(documents)


def test_whole_pipeline(spark, tmp_path, documents):
    write(spark, tmp_path, documents, [(9999, 0, 0)])
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert tokens.columns[:4] == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert {row.doc_id for row in tokens.collect()} <= {row[0] for row in documents}
