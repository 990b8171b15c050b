"""Per-order list of product names, as the admin order list shows it, and a short key that tells if it changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _named_lines(order_details: DataFrame, products: DataFrame) -> DataFrame:
    """``order_id, name`` of the lines that a product list shows."""
    names = products.select("product_id", "name").where(F.col("name").isNotNull())
    return order_details.select("order_id", "product_id").join(names, "product_id", "inner")


def product_lists(order_details: DataFrame, products: DataFrame) -> DataFrame:
    """``order_id, product_list``: one name per line, sorted by code point, joined by ', '.

    Lines whose product is unknown or has a NULL name contribute nothing; repeated
    lines repeat the name and quantity does not. Orders with no named line get no
    row, so a left join turns them into a NULL list. The lines are aggregated
    before any join to the (much smaller) order table, so the join sees one row
    per order instead of one per line.
    """
    return _named_lines(order_details, products).groupBy("order_id").agg(
        F.expr("listagg(name, ', ') WITHIN GROUP (ORDER BY name)").alias("product_list"))


def _key(low: Column, high: Column) -> Column:
    return F.shiftleft(high, 32).bitwiseXOR(low)


def _halves(name: Column) -> tuple[Column, Column]:
    """The low and the high half of a name's hash, whose sums can't overflow."""
    code = F.xxhash64(name)
    return code.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(code, 32)


def list_keys(order_details: DataFrame, products: DataFrame) -> DataFrame:
    """``order_id, list_key``: one number made of two sums, over the halves of the names' hashes.

    Orders with equal product lists have equal keys, whatever the order of their lines. A key has a fixed size,
    so comparing keys costs less than building and comparing lists. Orders without a list get no row.
    """
    low, high = _halves(F.col("name"))
    return _named_lines(order_details, products).groupBy("order_id").agg(_key(F.sum(low), F.sum(high)).alias("list_key"))


def keyed_product_lists(order_details: DataFrame, products: DataFrame) -> DataFrame:
    """``order_id, product_list, list_key`` as in ``product_lists`` and ``list_keys``, from one grouping of the lines."""
    def total(half: int) -> Column:
        return F.aggregate("names", F.lit(0).cast("bigint"), lambda sum_, name: sum_ + _halves(name)[half])

    names = _named_lines(order_details, products).groupBy("order_id").agg(F.array_sort(F.collect_list("name")).alias("names"))
    return names.select("order_id", F.array_join("names", ", ").alias("product_list"), _key(total(0), total(1)).alias("list_key"))
