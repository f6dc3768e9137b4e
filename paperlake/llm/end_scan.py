"""Token counts of the documents in flat token files, found by a scan for the end-of-document id.

A flat file is nothing but ids of a fixed width, little-endian and unsigned, without an index. It is read in blocks that
any task can take; each block reports where the end id stands. A prefix scan over the blocks of a file then gives what
each needs from those before it: how many documents have ended, and where the open one began.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paperlake.session import scratch_path

BLOCK_BYTES = 8 << 20


def flat_files(spark: SparkSession, folder: str) -> DataFrame:
    """path and length of the files below ``folder``; their content isn't read."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path", "length")


def document_lengths(files: DataFrame, end_id: int, width: int = 2, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row for each document in ``files`` (path, length in bytes): path, place (from 0), start, n_tokens, closed.

    ``n_tokens`` counts the end id. Ids after the last end id of a file make a document with ``closed`` false. An
    empty file has none. A length that is no multiple of ``width`` raises an error. A path listed twice is read once;
    rows with a null path or length take no part.
    """
    spark = files.sparkSession
    step = max(width, block_bytes // width * width)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                if row["length"] % width:
                    raise ValueError(f"{row['path']} is cut off within an id")
                store, path = fs.FileSystem.from_uri(row["path"])
                with store.open_input_file(path) as file:
                    ids = np.frombuffer(file.read_at(min(step, row["length"] - row["begin"]), row["begin"]), f"<u{width}")
                ends = np.flatnonzero(ids == end_id) + row["begin"] // width
                yield pa.RecordBatch.from_pydict({
                    "path": [row["path"]], "begin": pa.array([row["begin"]], pa.int64()), "until": pa.array([row["begin"] // width + len(ids)], pa.int64()),
                    "ends": pa.array([ends], pa.list_(pa.int64())),
                })

    known = files.where("path is not null and length > 0").groupBy("path").agg(F.max("length").alias("length"))
    blocks = known.select("path", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(step).cast("long"))).alias("begin"))
    stored = scratch_path(spark, "end-marks")
    blocks.repartition("path", "begin").mapInArrow(scan, "path string, begin long, until long, ends array<long>").write.parquet(stored)

    found = spark.read.parquet(stored)
    earlier = Window.partitionBy("path").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("path")
    scanned = found.select("path", "begin", "until", F.size("ends").alias("n"), F.try_element_at("ends", F.lit(-1)).alias("last")).select(
        "path", "begin",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("place_before"),
        F.coalesce(F.max("last").over(earlier) + 1, F.lit(0)).alias("open_since"),
        # Only the last block says what is left open at the end of the file.
        F.when(F.col("begin") == F.max("begin").over(whole), F.col("until")).alias("file_end"),
    )
    joined = found.select("path", "begin", "ends").join(scanned, ["path", "begin"])
    left_open = F.coalesce(F.try_element_at("ends", F.lit(-1)) + 1, F.col("open_since"))
    marks = F.transform("ends", lambda end: F.struct(end.alias("end"), F.lit(True).alias("closed")))
    marks = F.when(F.col("file_end") > left_open, F.concat(marks, F.array(F.struct((F.col("file_end") - 1).alias("end"), F.lit(False).alias("closed"))))).otherwise(marks)
    starts = F.concat(F.array("open_since"), F.transform("ends", lambda end: end + 1))
    # Each end gets its start before the rows part, so a row carries nothing of the others.
    marked = joined.select("path", "place_before", marks.alias("marks"), starts.alias("starts"))
    both = F.arrays_zip("marks", F.slice("starts", F.lit(1), F.size("marks")).alias("start"))
    rows = marked.select("path", "place_before", F.posexplode(both).alias("i", "both"))
    start = F.col("both.start")
    return rows.select("path", (F.col("place_before") + F.col("i")).alias("place"), start.alias("start"), (F.col("both.marks.end") - start + 1).alias("n_tokens"), "both.marks.closed")
