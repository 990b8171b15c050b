"""The admin dashboard's figures, kept current while customers, orders and order lines arrive.

No row is read twice. Each micro-batch adds its own counts to the figures of the batch before. Only one figure needs to
remember rows: an order counts as New or Paid once its customer is known, whichever came first. A join of the two
streams does that. Its state keeps a few bytes for each New or Paid order and each customer, so at large sizes set
``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB provider, which keeps it on disk.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kassaflow.operators.sequence import materialize
from kassaflow.plans.orders import top_by_lines
from kassaflow.sources.store import SCHEMAS
from kassaflow.streaming.intake import read_table_stream
from kassaflow.streaming.ledger import BatchLedger

TOTALS = {"clients_count": "bigint", "orders_count": "bigint", "total_revenue": "decimal(38,2)", "new_count": "bigint",
          "paid_count": "bigint"}
FIGURES = ["clients_count", "orders_count", "total_revenue", "top_product", "new_count", "paid_count"]
PARTS = 8  # one customer's orders are joined in this many places


def _counts(rows: DataFrame, **values) -> DataFrame:
    """What each row adds to the totals, or to the lines of a product."""
    columns = TOTALS | {"product_id": "bigint", "lines": "bigint"}
    return rows.select(*[values.get(c, F.lit(None)).cast(kind).alias(c) for c, kind in columns.items()])


def dashboard_events(customers: DataFrame, order_headers: DataFrame, order_details: DataFrame) -> DataFrame:
    """Everything that changes a figure, from streams of the three tables."""
    one = F.lit(1)
    orders = order_headers.where("status in ('New', 'Paid')").select(
        F.col("customer_id").alias("buyer"), F.pmod("order_id", F.lit(PARTS)).alias("part"), "status")
    people = customers.select("customer_id", F.explode(F.expr(f"sequence(0L, {PARTS - 1}L)")).alias("place"))
    known = orders.join(people, (F.col("buyer") == F.col("customer_id")) & (F.col("part") == F.col("place")))
    return reduce(DataFrame.union, [
        _counts(customers, clients_count=one),
        _counts(order_headers, orders_count=one, total_revenue=F.col("total_amount")),
        _counts(known, new_count=(F.col("status") == "New").cast("int"), paid_count=(F.col("status") == "Paid").cast("int")),
        _counts(order_details.where("product_id is not null"), product_id=F.col("product_id"), lines=one)])


def dashboard_batch_writer(products: DataFrame, ledger: BatchLedger):
    """The ``foreachBatch`` function: adds a micro-batch's counts to the figures before it."""
    def process(batch: DataFrame, batch_id: int) -> None:
        # Runs for a replayed batch as well, so that the join's state is written; its result is then not used.
        added = materialize(batch.groupBy("product_id").agg(*[F.sum(c).alias(c) for c in [*TOTALS, "lines"]]), "dashboard_batch")
        if ledger.is_committed(batch_id):
            return
        totals, lines = added.select(*TOTALS), added.where("product_id is not null").select("product_id", "lines")
        if batch_id > 0:
            totals = totals.union(ledger.read_batch("figures", batch_id - 1).select(*TOTALS))
            lines = lines.union(ledger.read_batch("product_lines", batch_id - 1))
        lines = materialize(lines.groupBy("product_id").agg(F.sum("lines").alias("lines")), "product_lines")
        top = top_by_lines(lines, products).limit(1).select("name")
        figures = totals.agg(*[
            (F.sum(c) if c == "total_revenue" else F.coalesce(F.sum(c), F.lit(0))).cast(kind).alias(c)
            for c, kind in TOTALS.items()]).withColumn("top_product", top.scalar())
        ledger.commit(batch_id, {"figures": figures.select(*FIGURES), "product_lines": lines})
    return process


def start_dashboard_stream(spark: SparkSession, tables: dict[str, str], products: DataFrame, checkpoint: str, output: str,
                           files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start keeping the figures of the tables at ``tables`` (paths of customers, order_headers and order_details).

    ``figures`` under ``output`` gets one row for each micro-batch: the figures over all rows received so far.
    """
    streams = [read_table_stream(spark, tables[name], SCHEMAS[name], files_per_batch)
               for name in ("customers", "order_headers", "order_details")]
    writer = (dashboard_events(*streams).writeStream.outputMode("append")
              .foreachBatch(dashboard_batch_writer(products, BatchLedger(spark, output)))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def latest_figures(spark: SparkSession, output: str) -> DataFrame:
    """The figures after the last micro-batch; counts of 0 and NULLs before the first one."""
    ledger = BatchLedger(spark, output)
    committed = ledger.committed()
    if committed:
        return ledger.read_batch("figures", max(committed))
    columns = TOTALS | {"top_product": "string"}
    return spark.range(1).select(*[F.lit(0 if c.endswith("count") else None).cast(columns[c]).alias(c) for c in FIGURES])
