"""Customer and product listings of the admin pages."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassaflow.operators.sequence import with_position


def customers_newest_first(customers: DataFrame) -> DataFrame:
    """Every customer with all columns and ``position``: newest registration first, ties by id."""
    return with_position(customers, [F.col("created_at").desc_nulls_last(), F.col("customer_id").asc()])


def customer_directory(customers: DataFrame) -> DataFrame:
    """Picker list: id and names, ``position`` by last name in code-point order, NULL first, ties by id."""
    picked = customers.select("customer_id", "first_name", "last_name")
    return with_position(picked, [F.col("last_name").asc_nulls_first(), F.col("customer_id").asc()])


def customer_info(customers: DataFrame, ids: Iterable[int]) -> DataFrame:
    """All columns of the customers whose ids are listed; unknown ids give no row."""
    wanted = sorted({int(i) for i in ids})
    return customers.where(F.col("customer_id").isin(wanted))


def customer_info_for(customers: DataFrame, ids: DataFrame) -> DataFrame:
    """``customer_info`` for a DataFrame of ids (column ``customer_id``) of any size."""
    return customers.join(ids.select("customer_id"), "customer_id", "left_semi")


def products_by_price(products: DataFrame) -> DataFrame:
    """Catalogue with all columns and ``position``: cheapest first, NULL prices first, ties by id."""
    return with_position(products, [F.col("price").asc_nulls_first(), F.col("product_id").asc()])


# Reference SQL (DuckDB) for the tests: the same results stated directly.
CUSTOMERS_NEWEST_FIRST_SQL = """
SELECT *, row_number() OVER (ORDER BY created_at DESC NULLS LAST, customer_id) AS position
FROM customers
"""

CUSTOMER_DIRECTORY_SQL = """
SELECT customer_id, first_name, last_name,
       row_number() OVER (ORDER BY last_name ASC NULLS FIRST, customer_id) AS position
FROM customers
"""

CUSTOMER_INFO_SQL = """
SELECT * FROM customers WHERE customer_id IN (1, 2, 3, 999999999999)
"""

PRODUCTS_BY_PRICE_SQL = """
SELECT *, row_number() OVER (ORDER BY price ASC NULLS FIRST, product_id) AS position
FROM products
"""
