"""Warehouse tables built from gold snapshots: runs, metric counts, source sentiment,
latest articles and check results, plus the table rules checked before a load.

Snapshots are applied in ``snapshot_path`` order: the last snapshot of a run
(same generated_at instant) is the one whose detail rows are kept.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslake.functions.timestamps import parse_iso8601
from newslake.operators import checks as chk

# Snapshot section and the metric name its rows carry in the warehouse.
METRIC_NAMES = (
    ("articles_by_source", "source"),
    ("articles_by_topic", "topic"),
    ("articles_by_sentiment", "sentiment"),
    ("articles_by_language", "language"),
    ("articles_by_source_country", "source_country"),
    ("top_tags", "tag"),
    ("top_companies", "company"),
    ("top_currencies", "currency"),
    ("top_countries_mentioned", "country_mentioned"),
)

RUN_COLUMNS = ("run_id", "generated_at", "engine", "record_count", "average_quality_score", "loaded_at")
RUN_SCHEMA = (
    "run_id bigint, generated_at timestamp, engine string, record_count bigint, "
    "average_quality_score decimal(8,4), loaded_at timestamp"
)


def score4(c: Column) -> Column:
    """A score as decimal(8,4), rounded half up; null when it does not fit."""
    return c.try_cast("decimal(8,4)")


def snapshot_instants(snapshots: DataFrame, loaded_at: Column) -> DataFrame:
    """Adds ``instant``: generated_at parsed as ISO 8601, else the load time."""
    return snapshots.withColumn("instant", F.coalesce(parse_iso8601(F.col("generated_at")), loaded_at))


def last_per_instant(snapshots: DataFrame) -> DataFrame:
    """The last applied snapshot (greatest snapshot_path) of each instant."""
    cols = snapshots.columns
    return (
        snapshots.groupBy("instant")
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("snapshot_path")).alias("__s"))
        .select(*[F.col("__s")[c].alias(c) for c in cols])
    )


def first_per_instant(snapshots: DataFrame) -> DataFrame:
    """The first applied snapshot (smallest snapshot_path) of each instant."""
    cols = snapshots.columns
    return (
        snapshots.groupBy("instant")
        .agg(F.min_by(F.struct(*[F.col(c) for c in cols]), F.col("snapshot_path")).alias("__s"))
        .select(*[F.col("__s")[c].alias(c) for c in cols])
    )


def upsert_runs(runs: DataFrame, snapshots: DataFrame, loaded_at) -> DataFrame:
    """The run table after upserting every snapshot on its generated_at instant.

    Existing runs keep their run_id; new runs take the instant in microseconds
    since the epoch. Other columns come from the last snapshot of the instant.
    """
    loaded = loaded_at if isinstance(loaded_at, Column) else F.lit(loaded_at).cast("timestamp")
    last = last_per_instant(snapshot_instants(snapshots, loaded))
    incoming = last.select(
        F.col("instant").alias("generated_at"),
        F.coalesce(F.nullif(F.col("engine"), F.lit("")), F.lit("unknown")).alias("engine"),
        F.coalesce(F.col("record_count"), F.lit(0).cast("long")).alias("record_count"),
        score4(F.coalesce(F.col("average_quality_score"), F.lit(0.0))).alias("average_quality_score"),
        loaded.alias("loaded_at"),
    )
    existing_ids = runs.select("generated_at", F.col("run_id").alias("__old_id"))
    updated = incoming.join(existing_ids, "generated_at", "left").select(
        F.coalesce(F.col("__old_id"), F.unix_micros("generated_at")).alias("run_id"),
        "generated_at", "engine", "record_count", "average_quality_score", "loaded_at",
    )
    untouched = runs.join(incoming.select("generated_at"), "generated_at", "left_anti").select(*RUN_COLUMNS)
    return untouched.unionByName(updated)


def with_run_ids(snapshots: DataFrame, runs: DataFrame, loaded_at, which: str = "last") -> DataFrame:
    """The last (or first) snapshot of each run with its run_id from the upserted run table."""
    loaded = loaded_at if isinstance(loaded_at, Column) else F.lit(loaded_at).cast("timestamp")
    inst = snapshot_instants(snapshots, loaded)
    chosen = last_per_instant(inst) if which == "last" else first_per_instant(inst)
    ids = runs.select(F.col("generated_at").alias("instant"), "run_id")
    return chosen.join(ids, "instant", "inner")


def metric_counts(snaps: DataFrame) -> DataFrame:
    """(run_id, metric_name, value, article_count); null or '' value as 'unknown', repeats summed."""
    parts = F.array(*[
        F.struct(F.lit(name).alias("metric_name"), F.col(section).alias("rows"))
        for section, name in METRIC_NAMES
    ])
    per_section = snaps.select("run_id", F.inline(parts)).where(F.col("rows").isNotNull())
    elems = per_section.select("run_id", "metric_name", F.explode("rows").alias("e"))
    rows = elems.select(
        "run_id", "metric_name",
        F.coalesce(F.nullif(F.col("e.value"), F.lit("")), F.lit("unknown")).alias("value"),
        F.coalesce(F.col("e.count"), F.lit(0).cast("long")).alias("article_count"),
    )
    return rows.groupBy("run_id", "metric_name", "value").agg(F.sum("article_count").cast("long").alias("article_count"))


def source_sentiment_facts(snaps: DataFrame) -> DataFrame:
    """(run_id, source, average_sentiment_score decimal(8,4), article_count) per run and source."""
    elems = snaps.select("run_id", F.posexplode("average_sentiment_by_source").alias("pos", "e"))
    rows = elems.select(
        "run_id", "pos",
        F.coalesce(F.nullif(F.col("e.source"), F.lit("")), F.lit("unknown")).alias("source"),
        score4(F.coalesce(F.col("e.average_sentiment_score"), F.lit(0.0))).alias("score"),
        F.coalesce(F.col("e.article_count"), F.lit(0).cast("long")).alias("article_count"),
    )
    return rows.groupBy("run_id", "source").agg(
        F.min_by("score", "pos").alias("average_sentiment_score"),
        F.sum("article_count").cast("long").alias("article_count"),
    )


def latest_article_facts(snaps: DataFrame) -> DataFrame:
    """One row per run and latest article ID (first in list order), typed timestamp and score."""
    elems = snaps.select("run_id", F.posexplode("latest_articles").alias("pos", "e")).where(
        F.col("e.article_id").isNotNull() & (F.col("e.article_id") != "")
    )
    rows = elems.select(
        "run_id", "pos",
        F.col("e.article_id").alias("article_id"),
        F.col("e.source").alias("source"),
        F.col("e.title").alias("title"),
        F.col("e.url").alias("url"),
        parse_iso8601(F.col("e.publication_timestamp")).alias("publication_timestamp"),
        F.col("e.sentiment").alias("sentiment"),
        F.col("e.topic").alias("topic"),
        score4(F.col("e.quality_score")).alias("quality_score"),
    )
    cols = ["source", "title", "url", "publication_timestamp", "sentiment", "topic", "quality_score"]
    kept = rows.groupBy("run_id", "article_id").agg(F.min_by(F.struct(*cols), "pos").alias("__r"))
    return kept.select("run_id", "article_id", *[F.col("__r")[c].alias(c) for c in cols])


def check_facts(snaps: DataFrame, checked_at) -> DataFrame:
    """Each run's check rows (from its last snapshot) with run_id and checked_at."""
    at = checked_at if isinstance(checked_at, Column) else F.lit(checked_at).cast("timestamp")
    staged = chk.with_checks(snaps)
    return staged.select("run_id", F.explode("checks").alias("c")).select(
        "run_id", *[F.col("c")[f].alias(f) for f in chk.CHECK_FIELDS], at.alias("checked_at"),
    )


# Required (NOT NULL) columns of each warehouse table.
NOT_NULL = {
    "dw_gold_runs": ("run_id", "generated_at", "engine", "record_count", "average_quality_score", "loaded_at"),
    "dw_metric_counts": ("run_id", "metric_name", "value", "article_count"),
    "dw_source_sentiment": ("run_id", "source", "average_sentiment_score", "article_count"),
    "dw_latest_articles": ("run_id", "article_id"),
    "dw_data_quality_checks": ("run_id", "check_name", "dimension", "status", "severity", "checked_at"),
}

# Primary keys of the keyed tables.
PRIMARY_KEYS = {
    "dw_gold_runs": ("run_id",),
    "dw_metric_counts": ("run_id", "metric_name", "value"),
    "dw_source_sentiment": ("run_id", "source"),
    "dw_latest_articles": ("run_id", "article_id"),
}


# Allowed ranges (null is the not-null rule's affair) and labels.
RANGES = {
    "dw_gold_runs": {"record_count": (0, None), "average_quality_score": (0, 1)},
    "dw_metric_counts": {"article_count": (0, None)},
    "dw_source_sentiment": {"article_count": (0, None), "average_sentiment_score": (-1, 1)},
    "dw_latest_articles": {"quality_score": (0, 1)},
    "dw_data_quality_checks": {},
}
LABELS = {"dw_data_quality_checks": {"status": ("passed", "failed"), "severity": ("warning", "error")}}


def _broken_rows(table: str, rows: DataFrame) -> DataFrame:
    """Every rule that a row breaks by itself, from one pass over the rows."""
    broken = [(F.col(c).isNull(), "not_null", c) for c in NOT_NULL[table]]
    for c, (low, high) in RANGES[table].items():
        outside = F.col(c) < low if high is None else ~F.col(c).between(low, high)
        broken.append((outside, "range", c))
    broken += [(~F.col(c).isin(*allowed), "enum", c) for c, allowed in LABELS.get(table, {}).items()]
    rules = F.array_compact(F.array(*[
        F.when(condition, F.struct(F.lit(rule).alias("rule"), F.lit(c).alias("item"))) for condition, rule, c in broken
    ]))
    return rows.select(F.col("run_id").cast("long").alias("run_id"), F.inline(rules)).select(
        F.lit(table).alias("table_name"), "rule", "run_id", "item"
    )


def _broken_keys(table: str, rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Keys that occur more than once, and runs that the run table lacks."""
    key = PRIMARY_KEYS.get(table)
    found = []
    if key:
        rest = [k for k in key if k != "run_id"] or ["run_id"]
        twice = rows.groupBy(*key).count().where("count > 1")
        found.append(twice.select(F.lit("primary_key").alias("rule"), "run_id", F.concat_ws("|", *[F.col(k).cast("string") for k in rest]).alias("item")))
    if table == "dw_gold_runs":
        twice = rows.groupBy("generated_at").agg(F.min("run_id").alias("run_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
        found.append(twice.select(F.lit("unique").alias("rule"), "run_id", F.date_format("generated_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("item")))
    else:
        orphans = rows.where("run_id is not null").select("run_id").distinct().join(runs.select("run_id"), "run_id", "left_anti")
        found.append(orphans.select(F.lit("foreign_key").alias("rule"), "run_id", F.col("run_id").cast("string").alias("item")))
    return reduce(DataFrame.unionByName, found).select(F.lit(table).alias("table_name"), "rule", F.col("run_id").cast("long").alias("run_id"), "item")


def constraint_violations(tables: dict) -> DataFrame:
    """(table_name, rule, run_id, item) for every broken rule; empty means the load may proceed."""
    runs = tables["dw_gold_runs"]
    found = [part for t in NOT_NULL for part in (_broken_rows(t, tables[t]), _broken_keys(t, tables[t], runs))]
    return reduce(DataFrame.unionByName, found)


def build_tables(runs_before: DataFrame, snapshots: DataFrame, loaded_at, checked_at=None) -> dict:
    """The five warehouse tables after loading ``snapshots`` onto ``runs_before``."""
    runs = upsert_runs(runs_before, snapshots, loaded_at)
    snaps = with_run_ids(snapshots, runs, loaded_at)
    return {
        "dw_gold_runs": runs,
        "dw_metric_counts": metric_counts(snaps),
        "dw_source_sentiment": source_sentiment_facts(snaps),
        "dw_latest_articles": latest_article_facts(snaps),
        "dw_data_quality_checks": check_facts(snaps, checked_at if checked_at is not None else loaded_at),
    }
