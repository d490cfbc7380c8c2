"""Streaming URL deduplication: each fetched article URL is emitted once, across restarts.

Which URLs have been emitted is kept in the state of a streaming aggregation, on disk and by URL, so a batch
looks up its own URLs only.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.sources.tables import exists
from newslake.streaming.runner import start, state_on_disk

EMITTED = "url string, fetch_id long, source string, fetched_at timestamp, fetch_error boolean"

OnEmit = Callable[[DataFrame, DataFrame, int], None]


def _saved_stream(spark: SparkSession, seen: DataFrame, folder: str) -> DataFrame:
    """The saved URLs as a stream, which a query reads once, in its first batch."""
    if not exists(spark, os.path.join(folder, "_SUCCESS")):
        seen.select("url").write.mode("overwrite").parquet(folder)
    return spark.readStream.schema("url string").parquet(folder)


def first_fetches(fetches: DataFrame) -> DataFrame:
    """The earliest fetch of each URL whose rows, all with a fetch_id, came in the stream's current batch only.

    A batch's rows all bear its own start time, so a URL that came before has another time too.
    """
    now = F.current_timestamp()
    order = F.struct(
        F.col("fetch_id").isNotNull().alias("fetched"), F.col("fetched_at").isNull().alias("undated"),
        "fetched_at", "fetch_id", "source", "fetch_error", "file",
    )
    urls = fetches.withColumn("batch_time", now).groupBy("url").agg(
        F.min("batch_time").alias("since"), F.max("batch_time").alias("until"), F.min(order).alias("first")
    )
    new = urls.where((F.col("since") == now) & (F.col("until") == now) & F.col("first.fetched"))
    return new.select("url", *[f"first.{c}" for c in ("fetch_id", "source", "fetched_at", "fetch_error", "file")])


def emit_new_urls(spark: SparkSession, fetch_stream: DataFrame, seen: DataFrame, out_root: str, checkpoint: str,
                  once: bool = True, on_emit: OnEmit | None = None) -> DataFrame:
    """Emit the earliest fetch of every article URL not seen before; failed fetches are emitted too.

    ``fetch_stream`` is a Parquet file stream. ``seen`` holds the URLs that count as emitted when the
    stream starts for the first time. Each micro-batch writes its rows under its own batch partition, so
    a replayed batch overwrites itself. ``on_emit(rows, fetches, batch_id)`` may build events for the
    emitted rows from their fetches, which are read from the batch's own files; if it fails, the batch is
    done again.
    """
    emitted_path = os.path.join(out_root, "emitted")
    failed = F.col("error").isNotNull() | F.col("body").isNull()
    articles = fetch_stream.where("kind = 'article'").select(
        "url", "fetch_id", "source", "fetched_at", failed.alias("fetch_error"), F.col("_metadata.file_path").alias("file")
    )
    saved = _saved_stream(spark, seen, os.path.join(out_root, "_saved_urls"))
    fresh = first_fetches(articles.unionByName(saved, allowMissingColumns=True))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("batch_id", F.lit(batch_id)).persist()
        rows.drop("file").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(emitted_path)
        files = [r.file for r in rows.select("file").distinct().collect()]
        if on_emit is not None and files:
            on_emit(rows.drop("file"), spark.read.schema(fetch_stream.schema).parquet(*files), batch_id)
        rows.unpersist()

    with state_on_disk(spark):
        start(fresh.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint, once)
    return spark.read.schema(f"{EMITTED}, batch_id long").parquet(emitted_path).drop("batch_id")
