"""Silver to gold: build the snapshot from all silver articles and publish it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.operators import gold, silver
from newslake.session import new_work_dir, stored
from newslake.sources import files
from newslake.sources.tables import read_table


def build_gold(silver_rows: DataFrame, generated_at: str | None = None, k: int | None = 10) -> DataFrame:
    """The gold snapshot of silver rows after first-copy deduplication.

    Without ``generated_at`` the snapshot is stamped with the newest
    silver_processed_at of its input, so rebuilding the same silver gives the
    same snapshot. The deduplicated columns are stored once, as every section reads them.
    """
    dedup = stored(silver.keep_first_per_article(silver_rows, *gold.SNAPSHOT_COLUMNS))
    snap = gold.gold_snapshot(dedup, generated_at or "", k)
    if generated_at is None:
        stamp = dedup.agg(F.date_format(F.max("silver_processed_at"), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("__g"))
        snap = snap.drop("generated_at").withColumn("__k", F.lit(1)).join(F.broadcast(stamp.withColumn("__k", F.lit(1))), "__k").select(
            F.col("__g").alias("generated_at"), *[c for c in snap.columns if c != "generated_at"]
        )
    return snap


def publish(spark: SparkSession, snapshot: DataFrame, out_root: str) -> DataFrame:
    """Write the snapshot under its timestamped name and as 'latest'; return it read back."""
    named = snapshot.withColumn(
        "name",
        F.concat(F.lit("gold_"), F.regexp_replace(F.col("generated_at"), r"[^0-9TZ]", "")),
    )
    files.publish_snapshots(named, out_root, latest=snapshot)
    return spark.read.schema(gold.GOLD_SCHEMA).json(out_root + "/latest")


def silver_to_gold(spark: SparkSession, root: str, generated_at: str | None = None, k: int | None = 10) -> DataFrame:
    """One gold snapshot from all silver articles, published and read back."""
    snap = build_gold(read_table(spark, root, "silver_articles"), generated_at, k)
    return publish(spark, snap, new_work_dir(spark, "gold"))
