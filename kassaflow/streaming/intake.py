"""Streaming sign-up and checkout: the batch jobs applied to each micro-batch of a feed.

The feed folder is read as a stream of parquet files in arrival order, with an
explicit schema. Each micro-batch:

1. keeps one row per ``request_id`` and drops ids already handled by an earlier
   batch (an anti-join against the recorded ids near those of the batch);
2. numbers accepted requests after the largest id so far (the base table's for the
   first batch, then the one that the batch before recorded), as the batch job does;
3. commits its receipts, rejections and appended rows through a ``BatchLedger``.

No watermark is used: a request is never dropped for arriving late, and
redelivered ids are found in the written receipts instead of in state kept in
memory. When request ids arrive in increasing order, the ids given out equal
those of the batch job over the whole feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from kassaflow.operators.sequence import assign_ids, materialize
from kassaflow.plans import intake as batch_intake
from kassaflow.sources import requests as rq
from kassaflow.sources.store import CUSTOMERS, ORDER_DETAILS, ORDER_HEADERS, PAYMENTS, REQUEST_FEED, Store
from kassaflow.streaming.ledger import BatchLedger


def read_table_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """A table's folder (or file) as a stream in file order, with the given schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    folder, name = path.rstrip("/").rsplit("/", 1)
    if name.endswith(".parquet") and _is_file(spark, path, schema):
        # A single-file table: watch its folder, restricted to that file name.
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def read_feed_stream(spark: SparkSession, feed_path: str, files_per_batch: int | None = None) -> DataFrame:
    """A request feed folder (or file) as a stream, with the feed schema."""
    return read_table_stream(spark, feed_path, REQUEST_FEED, files_per_batch)


def _is_file(spark: SparkSession, path: str, schema: StructType) -> bool:
    """True when ``path`` names one parquet file rather than a folder of them."""
    files = spark.read.schema(schema).parquet(path).inputFiles()
    return len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/"))


def _largest_so_far(ledger: BatchLedger, batch_id: int, base: DataFrame, key: str) -> int:
    """Largest id given out so far, from the base table or from the record of the batch before."""
    known = (base.agg(F.max(key).alias("largest_id")) if batch_id == 0 else ledger.read_batch("progress", batch_id - 1))
    return known.first().largest_id or 0


def _progress(receipts: DataFrame, key: str, base: int) -> DataFrame:
    return receipts.agg(F.coalesce(F.max(key), F.lit(base)).cast("bigint").alias("largest_id"))


def _typed(df: DataFrame, schema) -> DataFrame:
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def checkout_batch_writer(store: Store, ledger: BatchLedger):
    """The ``foreachBatch`` function of the streaming checkout."""
    def process(batch: DataFrame, batch_id: int) -> None:
        if ledger.is_committed(batch_id):
            return
        decoded = rq.decode_purchases(ledger.not_handled(rq.distinct_requests(batch), batch_id))
        validated = batch_intake.validate_decoded_purchases(decoded, store.customers, store.products)
        base = _largest_so_far(ledger, batch_id, store.order_headers, "order_id")
        receipts, orders, lines, payments, rejected = batch_intake.checkout_rows(validated, base)
        ledger.commit(batch_id, {
            "receipts": receipts,
            "progress": _progress(receipts, "order_id", base),
            "rejected": rejected,
            "order_headers": _typed(orders, ORDER_HEADERS),
            "order_details": _typed(lines, ORDER_DETAILS),
            "payments": _typed(payments, PAYMENTS),
        }, handled="receipts")
    return process


def signup_batch_writer(customers: DataFrame, ledger: BatchLedger):
    """The ``foreachBatch`` function of the streaming sign-up."""
    def process(batch: DataFrame, batch_id: int) -> None:
        if ledger.is_committed(batch_id):
            return
        fresh = ledger.not_handled(rq.distinct_requests(batch), batch_id)
        decoded = materialize(rq.decode_signups(fresh), "signups")
        base = _largest_so_far(ledger, batch_id, customers, "customer_id")
        accepted = decoded.where(F.col("reason").isNull())
        numbered = assign_ids(accepted, [F.col("request_id").asc()], base, "customer_id")
        rejected = decoded.where(F.col("reason").isNotNull())
        receipts = numbered.select("request_id", "customer_id", "reason").unionByName(
            rejected.select("request_id", F.lit(None).cast("bigint").alias("customer_id"), "reason"))
        added = numbered.select("customer_id", "first_name", "last_name", "email", "phone",
                                F.col("received_at").alias("created_at"))
        ledger.commit(batch_id, {"receipts": receipts, "progress": _progress(receipts, "customer_id", base),
                                 "rejected": rejected, "customers": _typed(added, CUSTOMERS)}, handled="receipts")
    return process


def start_checkout_stream(spark: SparkSession, feed_path: str, store: Store, checkpoint: str, output: str,
                          files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the streaming checkout; receipts and appended rows go to ``output`` via a ``BatchLedger``."""
    ledger = BatchLedger(spark, output)
    writer = (read_feed_stream(spark, feed_path, files_per_batch).writeStream
              .foreachBatch(checkout_batch_writer(store, ledger))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_signup_stream(spark: SparkSession, feed_path: str, customers: DataFrame, checkpoint: str, output: str,
                        files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the streaming sign-up; receipts and new customers go to ``output`` via a ``BatchLedger``."""
    ledger = BatchLedger(spark, output)
    writer = (read_feed_stream(spark, feed_path, files_per_batch).writeStream
              .foreachBatch(signup_batch_writer(customers, ledger))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
