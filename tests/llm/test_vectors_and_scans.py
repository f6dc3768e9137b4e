"""Vector search, connected components and the scan for document ends against plain Python."""

import numpy as np

from paperlake.llm.components import components
from paperlake.llm.end_scan import document_lengths, flat_files
from paperlake.llm.vector_blocks import nearest_vectors


def test_nearest_vectors(spark):
    random = np.random.default_rng(1)
    vectors = random.normal(size=(700, 12)).astype(np.float32)
    vectors[100:160] = vectors[99]
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)]
    odd = [(1000, None, ""), (1020, [0.0] * 12, ""), (1040, [float("nan")] * 12, ""), (1060, [None] * 12, ""), (1080, [], ""), (None, [1.0] * 12, ""), (1100, [1.0, 2.0], ""), (1101, [3.0, 1.0], "")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score string")
    found = nearest_vectors(table.where("vec_id % 20 = 0"), table, 20, block_rows=150).collect()
    exact = vectors.astype(np.float64) @ vectors.astype(np.float64).T
    for query in range(0, 700, 20):
        own = sorted((row for row in found if row.query_id == query), key=lambda row: row["rank"])
        best = [i for i in np.lexsort((np.arange(700), -np.round(exact[query], 12))) if i != query][:20]
        assert [row.vec_id for row in own] == best and np.allclose([row.score for row in own], exact[query][best], atol=1e-12)
    assert [(row.vec_id, row.score) for row in found if row.query_id >= 1000] == [(1101, 5.0)]
    assert nearest_vectors(table.limit(0), table, 3).count() == 0 == nearest_vectors(table, table.limit(0), 3).count()


def test_components(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 102), (102, 101), (7, 7), (100, 102), (200, 100)] + [(300, i) for i in range(301, 330)]
    found = {row.node: row.component for row in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in (100, 101, 102, 200)}, **{i: 300 for i in range(300, 330)}}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_document_ends_across_blocks(spark, tmp_path):
    random = np.random.default_rng(6)
    files = {"a": random.integers(0, 9, 5000), "b": np.array([0, 0, 0]), "c": np.full(900, 5), "d": np.zeros(0), "e": np.append(np.full(700, 3), 0)}
    for name, ids in files.items():
        (tmp_path / name).write_bytes(ids.astype("<u2").tobytes())
    found = document_lengths(flat_files(spark, str(tmp_path)), end_id=0, block_bytes=128).collect()
    for name, ids in files.items():
        ends = np.flatnonzero(ids == 0) + 1
        cuts = [0, *ends.tolist()] + [len(ids)] * int(len(ids) > (ends[-1] if len(ends) else 0))
        expected = [(i, a, b - a, i < len(ends)) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
        assert sorted(tuple(row)[1:] for row in found if row.path.endswith("/" + name)) == expected


def test_time_of_the_scan_grows_with_the_documents(spark, tmp_path):
    import time

    def seconds(documents):
        (tmp_path / str(documents)).mkdir()
        (tmp_path / str(documents) / "ids").write_bytes(np.tile(np.array([1, 2, 0], "<u2"), documents).tobytes())
        start = time.perf_counter()
        found = document_lengths(flat_files(spark, str(tmp_path / str(documents))), end_id=0)
        assert found.where("n_tokens = 3").count() == documents
        return time.perf_counter() - start

    seconds(1000)
    # A hundred times as many documents in one block take seconds, not hours.
    assert seconds(200_000) < 60
