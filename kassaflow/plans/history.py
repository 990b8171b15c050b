"""Customer pages that open alone: profiles and purchase histories stored in buckets of customers.

Both tables are bucketed by customer, so Spark finds a customer's rows in one bucket of each and joins the two without
a shuffle. The writers hand rows out by customer with Spark's rebalancing, which splits a customer with a large share
of all orders over several tasks; that customer's bucket then has several files.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassaflow.plans import orders, reports
from kassaflow.sources.store import Store

BUCKET_ROWS = 500_000
TABLES = ("profiles", "histories")


def write_customer_histories(store: Store, folder: str) -> None:
    """Write ``profiles`` (as ``reports.customer_profiles``) and ``histories`` (as ``orders.customer_orders``) of all customers.

    There is a bucket for every ``BUCKET_ROWS`` orders. Orders of unknown customers are left out.
    """
    buckets = max(8, math.ceil(store.order_headers.count() / BUCKET_ROWS))
    history = orders.customer_orders(store).join(store.customers.select("customer_id"), "customer_id", "left_semi")
    for name, rows in zip(TABLES, (reports.customer_profiles(store.customers), history)):
        table = f"{name}_{uuid.uuid4().hex}"
        (rows.hint("rebalance", "customer_id").write.format("parquet").option("path", f"{folder}/{name}")
         .bucketBy(buckets, "customer_id").sortBy("customer_id").saveAsTable(table))
        # The files stay; a reader names them anew, in this session or another.
        rows.sparkSession.sql(f"DROP TABLE {table}")
        rows.sparkSession.createDataFrame([(buckets,)], "buckets int").write.parquet(f"{folder}/{name}_buckets")


def _open(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored table with its buckets known to Spark."""
    buckets = spark.read.parquet(f"{folder}/{name}_buckets").first().buckets
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(f"{folder}/{name}").schema)
    table = f"{name}_{uuid.uuid4().hex}"
    location = folder.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet CLUSTERED BY (customer_id) SORTED BY (customer_id) "
              f"INTO {buckets} BUCKETS LOCATION '{location}/{name}'")
    return spark.table(table)


def customer_pages(spark: SparkSession, folder: str, ids: Iterable[int] | None = None) -> DataFrame:
    """One row for each customer and order of theirs: the profile, and the order as in ``orders.customer_orders``.

    A customer without orders has one row with NULLs. Of ``ids``, repeated ones count once and unknown ones give no row;
    without ``ids`` all customers are returned. Only the buckets that hold ``ids`` are read.
    """
    profiles, histories = (_open(spark, folder, name) for name in TABLES)
    if ids is not None:
        wanted = sorted({int(i) for i in ids})
        profiles, histories = (t.where(F.col("customer_id").isin(*wanted)) for t in (profiles, histories))
    return profiles.join(histories, "customer_id", "left").select(
        "customer_id", "display_name", "email", "initial", "order_id", "order_date", "total_amount", "status",
        "product_list", "position")
