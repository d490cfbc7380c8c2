"""Watching the article topic for breaking stories."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.functions import jsonv
from newslake.operators import messages
from newslake.operators.stories import breaking_stories, event_subjects
from newslake.streaming.runner import start, state_on_disk

MENTION = ("kind", "value", "article_id", "source")


def watch_mentions(messages_stream: DataFrame, out_root: str, checkpoint: str, once: bool = True, interval: str = "10 seconds"):
    """Keep the earliest time at which each article names each company, person and country.

    The times are state of the stream, so a message that comes late or again changes only what it must. Each
    micro-batch logs the times that it changed under its own partition, which a replay overwrites.
    """
    decoded = messages.decode(messages_stream).where((F.col("status") == "ok") & jsonv.is_object(F.col("v")))
    named = decoded.select(
        "msg_time", "article_id", jsonv.string_at(F.col("v"), "$.metadata.source").alias("source"),
        F.explode(event_subjects(F.col("v"))).alias("subject"),
    ).where("article_id <> '' AND source <> ''")
    earliest = named.select("subject.*", "article_id", "source", "msg_time").groupBy(*MENTION).agg(F.min("msg_time").alias("named_at"))

    def log_changes(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("batch_id").parquet(os.path.join(out_root, "mentions"))

    with state_on_disk(messages_stream.sparkSession):
        return start(earliest.writeStream.outputMode("update").foreachBatch(log_changes), checkpoint, once, interval)


def current_stories(spark: SparkSession, out_root: str, silence_hours: int = 12, min_sources: int = 3) -> DataFrame:
    """The breaking stories in all that :func:`watch_mentions` has logged so far."""
    schema = "kind string, value string, article_id string, source string, named_at timestamp, batch_id int"
    logged = spark.read.schema(schema).parquet(os.path.join(out_root, "mentions"))
    return breaking_stories(logged.groupBy(*MENTION).agg(F.min("named_at").alias("named_at")), silence_hours, min_sources)
