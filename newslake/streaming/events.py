"""Streaming collection: enriched events of newly fetched articles, logged and sent on.

The event log is written first, a folder per micro-batch, and its events are sent from there. Once a topic
has taken them their URLs join the seen folder. What it did not take is offered again with the next batch
or run; only then is more of the log read than the batch's own events.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.operators import frontier
from newslake.plans.extraction import build_events, extract_pages, with_source
from newslake.sources.files import to_json_keep_nulls
from newslake.sources.tables import exists
from newslake.streaming.urls import emit_new_urls

LOG = logging.getLogger(__name__)
GROUPS = ("metadata", "article", "entities", "analytics", "quality", "governance")
LOG_SCHEMA = "url string, article_id string, event string, batch_id long"
SEEN_SCHEMA = "url string, batch_id long"

Sender = Callable[[DataFrame], None]


def events_of_fetches(emitted: DataFrame, fetched: DataFrame, sources: DataFrame, scraped_at: str) -> DataFrame:
    """Events of emitted URLs; a failed fetch has its title and date from the URL and its source's author."""
    known = frontier.attach_source(frontier.url_metadata(emitted), sources).select(
        *emitted.columns, "url_title", "url_date", "author_default")
    candidates = with_source(known, sources).select(
        "source", "source_country", "source_language", "url", "fetch_id", F.col("fetch_error").alias("failed"),
        F.col("url_title").alias("title"), F.col("author_default").alias("author"),
        F.col("url_date").alias("publication_timestamp"),
    )
    good = emitted.where(~F.col("fetch_error")).select("fetch_id")
    pages = fetched.select("fetch_id", "source", "url", "body", "charset", "fetched_at").join(good, "fetch_id", "left_semi")
    return build_events(candidates, extract_pages(pages, sources), scraped_at, "streaming")


def collect(spark: SparkSession, fetches: DataFrame, sources: DataFrame, seen: DataFrame, out_root: str, scraped_at: str,
            once: bool = True, send: Sender | None = None, notify: Sender | None = None) -> DataFrame:
    """Log an event for every article URL fetched for the first time, and send it on; returns the emitted URLs.

    ``send`` takes a DataFrame of (key, value) messages for a topic, ``notify`` the events for a webhook.
    """
    log = os.path.join(out_root, "events")
    caught_up = deliver(spark, out_root, send, notify)

    def write_events(emitted: DataFrame, batch: DataFrame, batch_id: int) -> None:
        events = events_of_fetches(emitted, batch, sources, scraped_at)
        rows = events.select("url", "article_id", to_json_keep_nulls(F.struct(*GROUPS)).alias("event"), F.lit(batch_id).alias("batch_id"))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").json(log)
        nonlocal caught_up
        caught_up = deliver(spark, out_root, send, notify, batch_id if caught_up else None)

    return emit_new_urls(spark, fetches, seen, out_root, os.path.join(out_root, "_checkpoint"), once, write_events)


def logged_events(spark: SparkSession, out_root: str, batch_id: int | None = None) -> DataFrame:
    """(url, article_id, event, batch_id, seen) of the event log, or of one batch of it.

    ``seen`` is false until the topic has taken the event.
    """
    log, taken = os.path.join(out_root, "events"), os.path.join(out_root, "seen")
    events = spark.read.schema(LOG_SCHEMA).json(log) if exists(spark, log) else spark.createDataFrame([], LOG_SCHEMA)
    urls = spark.read.schema(SEEN_SCHEMA).parquet(taken) if exists(spark, taken) else spark.createDataFrame([], SEEN_SCHEMA)
    if batch_id is not None:
        events, urls = (table.where(F.col("batch_id") == batch_id) for table in (events, urls))
    marked = events.join(urls.select("url").distinct().withColumn("taken", F.lit(True)), "url", "left")
    return marked.select("url", "article_id", "event", "batch_id", F.col("taken").isNotNull().alias("seen"))


def deliver(spark: SparkSession, out_root: str, send: Sender | None = None, notify: Sender | None = None,
            batch_id: int | None = None) -> bool:
    """Send the logged events, or those of one batch, whose URLs aren't seen; they become seen unless the topic fails.

    A failing webhook is only reported. An event may be sent twice if the job dies between sending
    and marking, so consumers should go by its article_id.
    """
    waiting = logged_events(spark, out_root, batch_id).where(~F.col("seen")).persist()
    try:
        if waiting.isEmpty():
            return True
        if notify is not None:
            try:
                notify(waiting.select("url", "event"))
            except Exception:
                LOG.exception("The webhook did not take a batch of events")
        if send is not None:
            try:
                send(waiting.select(F.encode("article_id", "UTF-8").alias("key"), F.encode("event", "UTF-8").alias("value")))
            except Exception:
                LOG.exception("The topic did not take a batch of events; it is offered again later")
                return False
        waiting.select("url", "batch_id").write.mode("append").partitionBy("batch_id").parquet(os.path.join(out_root, "seen"))
        return True
    finally:
        waiting.unpersist()
