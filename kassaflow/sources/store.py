"""Typed access to the store's tables and request feeds.

Each table is read from ``<folder>/<name>.parquet`` with an explicit schema, so a
file whose column types drift fails loudly instead of being silently re-typed.
Columns a table carries beyond the declared ones are kept, with their file types,
so that listings which return "all columns" pass them through.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("price", T.DecimalType(18, 2)),
    T.StructField("stock", T.IntegerType()),
])

ORDER_HEADERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("order_date", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("total_amount", T.DecimalType(18, 2)),
])

ORDER_DETAILS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DecimalType(18, 2)),
    T.StructField("line_total", T.DecimalType(18, 2)),
])

PAYMENTS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("method", T.StringType()),
])

REQUEST_FEED = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

DELETE_FEED = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("product_ref", T.StringType()),
])

REVIEWED_PAIRS = T.StructType(
    [T.StructField("pair_id", T.LongType())]
    + [T.StructField(f"{field}_{side}", T.StringType()) for side in "ab" for field in ("first_name", "last_name", "email", "phone")]
    + [T.StructField("same_person", T.BooleanType())])

SCHEMAS: dict[str, T.StructType] = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "order_headers": ORDER_HEADERS,
    "order_details": ORDER_DETAILS,
    "payments": PAYMENTS,
    "signup_requests": REQUEST_FEED,
    "product_requests": REQUEST_FEED,
    "purchase_requests": REQUEST_FEED,
    "delete_requests": DELETE_FEED,
    "reviewed_pairs": REVIEWED_PAIRS,
}

STORE_TABLES = ("customers", "products", "order_headers", "order_details", "payments")
FEEDS = ("signup_requests", "product_requests", "purchase_requests", "delete_requests")


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder``: a parquet file or folder."""
    return os.path.join(folder, f"{name}.parquet") if "://" not in folder else f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType, keep_extra: bool = True) -> DataFrame:
    """Read parquet at ``path`` with ``schema``; extra file columns are appended as found."""
    full = schema
    if keep_extra:
        declared = {f.name for f in schema.fields}
        extra = [f for f in spark.read.parquet(path).schema.fields if f.name not in declared]
        if extra:
            full = T.StructType(list(schema.fields) + extra)
    return spark.read.schema(full).parquet(path)


def load(spark: SparkSession, folder: str, name: str, keep_extra: bool = True) -> DataFrame:
    """Read one of the known tables from ``folder`` with its declared schema."""
    return read_table(spark, table_path(folder, name), SCHEMAS[name], keep_extra)


@dataclass(frozen=True)
class Store:
    """The five store tables. Writes return a new ``Store``; nothing is mutated."""

    customers: DataFrame
    products: DataFrame
    order_headers: DataFrame
    order_details: DataFrame
    payments: DataFrame

    def replace(self, **tables: DataFrame) -> "Store":
        values = {name: getattr(self, name) for name in STORE_TABLES}
        values.update(tables)
        return Store(**values)


def load_store(spark: SparkSession, folder: str, keep_extra: bool = True) -> Store:
    """Read the five store tables from ``folder``."""
    return Store(**{name: load(spark, folder, name, keep_extra) for name in STORE_TABLES})


def conform_columns(df: DataFrame, name: str) -> DataFrame:
    """Rename columns to table ``name``'s declared names and cast them to its types.

    Matching ignores case and underscores, so a database's ``CustomerID`` or
    ``TotalAmount`` maps to ``customer_id`` and ``total_amount``. Declared columns
    that are missing become NULL; other columns are kept as they are.
    """
    def norm(c: str) -> str:
        return c.lower().replace("_", "")

    by_norm = {norm(c): c for c in df.columns}
    used = set()
    declared = []
    for field in SCHEMAS[name].fields:
        source = by_norm.get(norm(field.name))
        used.add(source)
        value = df[source] if source else F.lit(None)
        declared.append(value.cast(field.dataType).alias(field.name))
    return df.select(*declared, *[df[c] for c in df.columns if c not in used])


def load_jdbc(spark: SparkSession, url: str, table: str, name: str, properties: dict[str, str],
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int | None = None) -> DataFrame:
    """Read store table ``name`` from a relational database table over JDBC.

    With ``partition_column`` (an integer key such as the table's id) and its bounds,
    Spark reads ``partitions`` key ranges in parallel instead of through one
    connection. Columns are conformed with ``conform_columns``.
    """
    reader = spark.read.options(**properties)
    if partition_column is not None:
        df = reader.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                         numPartitions=partitions)
    else:
        df = reader.jdbc(url, table)
    return conform_columns(df, name)
