"""Spark session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Python functions get rows in batches of about this size. Counted by rows alone, a batch of whole pages
#: takes hundreds of megabytes in each of an executor's Python processes.
BATCH_BYTES = str(4 << 20)

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Settings every job assumes: UTC wall clock, ANSI arithmetic, adaptive
# execution with skew handling, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Noting the Python line of every column expression makes large plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # JSON objects with a repeated key keep the last value, as JSON readers do.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": BATCH_BYTES,
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "newslake") -> SparkSession:
    """A session configured the way the jobs expect (used by tests and tools)."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings that change results (time zone) or bound memory on an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    A session on one machine that names none gets a private folder; on a cluster that is an error,
    since executors and the driver would each see a folder of their own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="newslake-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def stored(df: DataFrame) -> DataFrame:
    """The rows of ``df`` written to the shared checkpoint folder, with their lineage cut.

    The shuffle files that this took are removed at once: nothing reads them again, and else they stay until the
    driver happens to collect its garbage.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        # The setting holds for plans made under it, and only this function ever runs this one.
        return df.select("*").checkpoint(eager=True)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before) if before else spark.conf.unset(SHUFFLE_CLEANUP)


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder name under the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark).rstrip('/')}/work/{label}-{uuid.uuid4().hex[:12]}"
