"""Session settings the jobs rely on, and the shared folder for checkpoints."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Bytes per Arrow batch handed to a Python stage (Spark's default, stated
# explicitly): source archives and vectors are large rows, so batches are cut
# by size as well as by row count.
ARROW_BATCH_BYTES = str(64 * 1024 * 1024)

# Settings every job assumes: UTC wall clock for date arithmetic, adaptive
# execution for runtime coalescing and skew splitting, Arrow for Python stages.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": ARROW_BATCH_BYTES,
}


def scaled_settings(input_bytes: int, partition_bytes: int = 256 * 1024 * 1024,
                    min_partitions: int = 200, max_partitions: int = 500_000) -> dict:
    """Shuffle and scan sizing for an input of ``input_bytes``.

    The initial shuffle gets about one partition per ``partition_bytes`` of
    input (adaptive execution then coalesces small ones and splits skewed
    ones toward the same advisory size), and scans read files in splits of
    that size, so no task's share outgrows executor memory as the corpus grows.
    """
    partitions = max(min_partitions, min(max_partitions, -(-int(input_bytes) // partition_bytes)))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
    }


def build_session(master: str = "local[*]", app_name: str = "paperlake",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings above; ``extra`` overrides or adds settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(SESSION_DEFAULTS)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare_session(spark)
    return spark


def prepare_session(spark: SparkSession) -> None:
    """What results depend on, on a session created elsewhere: UTC times, and JSON objects that may repeat a key."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present and point at shared storage.
    Only a local session without the setting gets a fresh private folder,
    which is then recorded in the session so later calls agree.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    folder = tempfile.mkdtemp(prefix="paperlake-ckpt-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the checkpoint folder for one run's output."""
    base = ensure_checkpoint_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")


def checkpointed(df):
    """``df`` written to the shared checkpoint folder, with its lineage cut.

    Used for inputs that several stages scan, so they are computed once and
    survive the loss of an executor. Columns get fresh identities, so two
    stored copies of one source can be joined.
    """
    from pyspark.sql import functions as F

    ensure_checkpoint_dir(df.sparkSession)
    stored = df.checkpoint(eager=True)
    return stored.select(*[F.col(f"`{c}`").alias(c) for c in stored.columns])
