"""Jobs over published gold snapshots and the warehouse run table: checks,
warehouse facts, marts and dashboard figures."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.operators import checks as chk
from newslake.operators import marts, report
from newslake.operators import warehouse as wh
from newslake.plans import load
from newslake.session import new_work_dir, stored
from newslake.sources import files
from newslake.sources.tables import read_table

# Default load and check time of the warehouse jobs (a parameter of each job).
DEFAULT_LOADED_AT = "2026-04-22 00:00:00"


def _snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "gold_snapshots")


def _runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "run_history")


def snapshot_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """Every data-quality check of every snapshot, numbered in report order."""
    return chk.snapshot_quality_checks(_snapshots(spark, root))


def snapshot_header_checks(spark: SparkSession, root: str) -> DataFrame:
    """Header, section-consistency and per-source checks of every snapshot."""
    return chk.snapshot_header_checks(_snapshots(spark, root))


def latest_article_checks(spark: SparkSession, root: str) -> DataFrame:
    """Six checks per latest article of every snapshot."""
    return chk.latest_article_checks(_snapshots(spark, root))


def _tables(spark: SparkSession, root: str, loaded_at: str = DEFAULT_LOADED_AT) -> dict:
    return wh.build_tables(_runs(spark, root), _snapshots(spark, root), loaded_at)


def _snaps_with_runs(spark: SparkSession, root: str, loaded_at: str = DEFAULT_LOADED_AT, which: str = "last") -> DataFrame:
    runs = wh.upsert_runs(_runs(spark, root), _snapshots(spark, root), loaded_at)
    return wh.with_run_ids(_snapshots(spark, root), runs, loaded_at, which)


def upsert_gold_runs(spark: SparkSession, root: str, loaded_at: str = DEFAULT_LOADED_AT) -> DataFrame:
    """The run table after upserting every snapshot on its generated_at."""
    return wh.upsert_runs(_runs(spark, root), _snapshots(spark, root), loaded_at)


def metric_count_facts(spark: SparkSession, root: str) -> DataFrame:
    """Nine count sections of each run's last snapshot as long metric-count rows."""
    return wh.metric_counts(_snaps_with_runs(spark, root))


def source_sentiment_facts(spark: SparkSession, root: str) -> DataFrame:
    """Per run and source: average sentiment and article count."""
    return wh.source_sentiment_facts(_snaps_with_runs(spark, root))


def latest_article_facts(spark: SparkSession, root: str) -> DataFrame:
    """Per run: its latest articles with typed timestamp and score."""
    return wh.latest_article_facts(_snaps_with_runs(spark, root))


def check_facts(spark: SparkSession, root: str, checked_at: str = DEFAULT_LOADED_AT) -> DataFrame:
    """Per run: the check rows of its last snapshot with the check time."""
    return wh.check_facts(_snaps_with_runs(spark, root), checked_at)


def detail_rows(snapshots: DataFrame, checked_at: str = DEFAULT_LOADED_AT) -> dict[str, DataFrame]:
    """The rows of the four detail tables for snapshots with run IDs."""
    return {
        "dw_metric_counts": wh.metric_counts(snapshots),
        "dw_source_sentiment": wh.source_sentiment_facts(snapshots),
        "dw_latest_articles": wh.latest_article_facts(snapshots),
        "dw_data_quality_checks": wh.check_facts(snapshots, checked_at),
    }


def reload_details(spark: SparkSession, before: DataFrame, after: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Write the four detail tables of ``before`` with the runs of ``after`` replaced, and read them back."""
    old, tables = detail_rows(before), {}
    for name, rows in detail_rows(after).items():
        load.with_runs_replaced(old[name], rows, after).write.parquet(os.path.join(folder, name))
        tables[name] = spark.read.parquet(os.path.join(folder, name))
    return tables


def replace_run_details(spark: SparkSession, root: str) -> DataFrame:
    """The metric counts after the details of each run's first snapshot are replaced by those of its last."""
    before, after = (stored(_snaps_with_runs(spark, root, which=w)) for w in ("first", "last"))
    return reload_details(spark, before, after, new_work_dir(spark, "run-details"))["dw_metric_counts"]


def warehouse_constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the would-be warehouse tables that break a table rule.

    The five tables are materialised once (reliable checkpoint) so the rule
    scans do not rebuild them.
    """
    return wh.constraint_violations({name: stored(df) for name, df in _tables(spark, root).items()})


def latest_run(spark: SparkSession, root: str) -> DataFrame:
    """The newest run of the upserted run table."""
    return marts.latest_run(upsert_gold_runs(spark, root))


def source_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per run and source: count, average sentiment and share of the run."""
    return marts.source_performance(_tables(spark, root))


def topic_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Per run and topic: count and share of the run."""
    return marts.topic_distribution(_tables(spark, root))


def sentiment_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per run and sentiment label: count and share of the run."""
    return marts.sentiment_mix(_tables(spark, root))


def entity_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Per run: tag, company, currency and country counts."""
    return marts.entity_leaderboard(_tables(spark, root))


def latest_articles_mart(spark: SparkSession, root: str) -> DataFrame:
    """Latest-article facts of every run with its generation time."""
    return marts.latest_articles_mart(_tables(spark, root))


def quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Check counts per run, dimension, severity and status."""
    return marts.quality_summary(_tables(spark, root))


def quality_status(spark: SparkSession, root: str) -> DataFrame:
    """Per run: check totals and the overall status."""
    return report.quality_status(check_facts(spark, root))


def dashboard_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures per snapshot."""
    return report.dashboard_kpis(_snapshots(spark, root))


def metric_profile(spark: SparkSession, root: str) -> DataFrame:
    """Bar widths and running shares per snapshot section element."""
    return report.metric_profile(_snapshots(spark, root))


def check_highlights(spark: SparkSession, root: str) -> DataFrame:
    """The checks the dashboard shows per snapshot."""
    return report.check_highlights(_snapshots(spark, root))


def search_articles(spark: SparkSession, root: str, query: str = "  Market ") -> DataFrame:
    """Latest articles matching a free-text query."""
    return report.search_articles(_snapshots(spark, root), query)


def export_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """One dashboard document per snapshot, written as JSON and returned."""
    docs = report.dashboard_documents(_snapshots(spark, root))
    out = new_work_dir(spark, "dashboard")
    export = docs.select(
        F.sha1(F.col("snapshot_path")).alias("name"),
        F.concat(
            F.lit('{"gold":'), F.col("gold"), F.lit(',"quality":{"checks":'), F.col("checks"),
            F.lit(',"summary":'),
            files.to_json_keep_nulls(F.struct("total_checks", "passed_checks", "failed_errors", "failed_warnings", "status")),
            F.lit("}}"),
        ).alias("value"),
    )
    export.write.mode("overwrite").partitionBy("name").text(out)
    return docs


def publish_gold_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Every parseable snapshot kept under its timestamped name; 'latest' points at the newest."""
    snaps = _snapshots(spark, root).withColumn("instant", wh.parse_iso8601(F.col("generated_at")))
    snaps = snaps.where(F.col("instant").isNotNull()).withColumn(
        "name", F.concat(F.lit("gold_"), F.date_format("instant", "yyyyMMdd'T'HHmmss'Z'"))
    )
    cols = snaps.columns
    named = snaps.groupBy("name").agg(F.max_by(F.struct(*cols), "snapshot_path").alias("__s")).select(
        *[F.col("__s")[c].alias(c) for c in cols]
    )
    newest = named.orderBy(F.col("instant").desc(), F.col("name").desc()).limit(1).select(F.col("name").alias("__latest"))
    flagged = named.join(F.broadcast(newest), F.col("name") == F.col("__latest"), "left").withColumn(
        "is_latest", F.col("__latest").isNotNull()
    )
    payload = [c for c in _snapshots(spark, root).columns if c != "snapshot_path"]
    out = new_work_dir(spark, "gold")
    files.publish_snapshots(
        flagged.select("name", *payload), out,
        latest=flagged.where(F.col("is_latest")).select(*payload),
    )
    return flagged.select("name", F.col("instant").alias("generated_at"), "record_count", "is_latest")
