"""Table readers: explicit schemas, extra columns, and database-style column names."""

import os

from kassaflow.sources.store import conform_columns, load, table_path
from tests.compare import data_dir


def test_conform_database_columns(spark):
    # Column names and types as a relational store would return them; rows made up for the test.
    df = spark.createDataFrame(
        [(7, 3, "2024-02-01 10:00:00", "Paid", "12.50", "x")],
        "OrderID int, CustomerID int, OrderDate string, Status string, TotalAmount string, Note string")
    got = conform_columns(df, "order_headers")
    assert got.columns == ["order_id", "customer_id", "order_date", "status", "total_amount", "Note"]
    assert got.schema["order_id"].dataType.simpleString() == "bigint"
    assert got.schema["total_amount"].dataType.simpleString() == "decimal(18,2)"
    assert str(got.collect()[0].total_amount) == "12.50"


def test_missing_declared_column_is_null(spark):
    df = spark.createDataFrame([(1, "a")], "ProductID int, Name string")
    row = conform_columns(df, "products").collect()[0]
    assert (row.product_id, row.name, row.price, row.stock) == (1, "a", None, None)


def test_extra_file_columns_pass_through(spark, scratch):
    path = os.path.join(scratch, "customers.parquet")
    base = load(spark, data_dir("sf0.001"), "customers")
    base.withColumn("segment", base.customer_id % 3).write.parquet(path)
    got = load(spark, scratch, "customers")
    assert got.columns[-1] == "segment" and got.count() == base.count()
    assert table_path(scratch, "customers") == path
