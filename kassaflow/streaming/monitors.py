"""Streaming monitors over the purchase feed: ten-minute request windows and late-request quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kassaflow.functions.time import as_event_time, event_time_to_wall, micros_between
from kassaflow.sources import requests as rq
from kassaflow.streaming.intake import read_feed_stream
from kassaflow.streaming.ledger import BatchLedger

WINDOW = "10 minutes"
LATENESS = "1 hour"
LATE_AFTER_SECONDS = 3600


def windowed_purchase_counts(feed: DataFrame, window: str = WINDOW, lateness: str = LATENESS) -> DataFrame:
    """Streaming aggregate: ``window_start, requests, amount`` per window of request time.

    The watermark trails the largest request time seen by ``lateness``; rows older
    than that may be dropped, which bounds the state kept for open windows and for
    de-duplicating redelivered request ids (``dropDuplicatesWithinWatermark``).
    """
    decoded = rq.decode_purchases_rows(feed)
    timed = (decoded.where(F.col("requested_at").isNotNull())
             .withColumn("__t", as_event_time("requested_at"))
             .withWatermark("__t", lateness)
             .dropDuplicatesWithinWatermark(["request_id"]))
    grouped = timed.groupBy(F.window("__t", window).alias("__w")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("price").cast("decimal(38,2)").alias("amount"))
    return grouped.select(event_time_to_wall(F.col("__w.start")).alias("window_start"), "requests", "amount")


def start_purchase_window_counts(spark: SparkSession, feed_path: str, checkpoint: str, output: str,
                                 files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Run the window monitor in update mode; each micro-batch commits the windows it changed."""
    ledger = BatchLedger(spark, output)

    def process(updates: DataFrame, batch_id: int) -> None:
        if not ledger.is_committed(batch_id):
            ledger.commit(batch_id, {"updates": updates.withColumn("batch_id", F.lit(batch_id).cast("bigint"))})

    counts = windowed_purchase_counts(read_feed_stream(spark, feed_path, files_per_batch))
    writer = (counts.writeStream.outputMode("update").foreachBatch(process)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_window_counts(ledger: BatchLedger) -> DataFrame | None:
    """Current value of every window: its row from the latest micro-batch that updated it."""
    updates = ledger.read("updates")
    if updates is None:
        return None
    latest = F.max_by(F.struct("requests", "amount"), "batch_id")
    return updates.groupBy("window_start").agg(latest.alias("v")).select("window_start", "v.requests", "v.amount")


def late_requests(feed: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Requests received more than ``late_after_seconds`` after the page sent them."""
    delay_us = micros_between("requested_at", "received_at")
    return feed.where(F.col("requested_at").isNotNull() & (delay_us > late_after_seconds * 1_000_000)).select(
        "request_id", "requested_at", "received_at",
        F.floor(delay_us / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"))


def start_late_request_quarantine(spark: SparkSession, feed_path: str, checkpoint: str, output: str,
                                  files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Write late requests to ``output``'s ``quarantine`` table, each request id once across batches."""
    ledger = BatchLedger(spark, output)

    def process(batch: DataFrame, batch_id: int) -> None:
        if ledger.is_committed(batch_id):
            return
        late = ledger.not_handled(late_requests(rq.distinct_requests(batch)), batch_id)
        ledger.commit(batch_id, {"quarantine": late}, handled="quarantine")

    writer = (read_feed_stream(spark, feed_path, files_per_batch).writeStream.foreachBatch(process)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
