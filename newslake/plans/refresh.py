"""The scheduled refresh: new bronze to silver, silver to gold, checks and warehouse load."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from newslake.plans import load, publish
from newslake.streaming.silver import refine_stream, refined_articles

REFRESH_COLUMNS = ("generated_at", "engine", "record_count", "average_quality_score", "articles_by_source", "latest_articles")


def hourly_refresh(spark: SparkSession, bronze_root: str, out_root: str, generated_at: str, processed_at: str,
                   include_invalid: bool = True, k: int = 10, runs_before: DataFrame | None = None) -> DataFrame:
    """One refresh over what has landed; returns the published gold snapshot.

    New bronze objects are refined incrementally (file-stream checkpoint under
    ``out_root``), the snapshot is built from the whole silver layer, published,
    checked and loaded into the warehouse under ``out_root``.
    """
    refine_stream(spark, bronze_root, out_root, os.path.join(out_root, "_checkpoints", "silver"),
                  processed_at=processed_at, include_invalid=include_invalid, once=True)
    silver_rows = refined_articles(spark, out_root)
    snap = publish.build_gold(silver_rows, generated_at, k)
    published = publish.publish(spark, snap, os.path.join(out_root, "gold"))
    snapshot_rows = published.selectExpr("'gold/latest' as snapshot_path", "*")
    load.load_snapshots(spark, snapshot_rows, os.path.join(out_root, "warehouse"), processed_at,
                        runs_before=load.read_runs(spark, os.path.join(out_root, "warehouse"), runs_before))
    return published.select(*REFRESH_COLUMNS)
