"""Data-quality checks: integrity, stored totals, payments, duplicates and column profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassaflow.functions.keys import ACCEPTED_METHODS, folded_key, method_key
from kassaflow.operators.sequence import materialize
from kassaflow.sources.store import Store

MONEY_SUM = "decimal(38,2)"


def _ids_by_block(ids: DataFrame, name: str) -> DataFrame:
    """``block, name``: the distinct ``ref_id`` of every 64 neighbouring numbers as the bits of one."""
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("ref_id").bitwiseAND(F.lit(63)).cast("int"))
    return ids.where("ref_id is not null").groupBy(F.shiftright("ref_id", 6).alias("block")).agg(F.bit_or(bit).alias(name))


def orphan_rows(store: Store) -> DataFrame:
    """``kind, ref_id, referring_rows`` for references to customers, orders or products that do not exist.

    Each check compares the ids of both tables in blocks of 64, so that a task holds few rows however many orders there
    are. The referring rows are then counted for the missing ids only.
    """
    def missing(kind: str, referring: DataFrame, ref: str, target: DataFrame, key: str) -> DataFrame:
        refs = referring.select(F.col(ref).alias("ref_id"))
        both = _ids_by_block(refs, "used").join(
            _ids_by_block(target.select(F.col(key).alias("ref_id")), "existing"), "block", "left")
        absent = F.col("used").bitwiseAND(F.bitwise_not(F.coalesce("existing", F.lit(0).cast("bigint"))))
        places = F.filter(F.sequence(F.lit(0), F.lit(63)), lambda i: F.getbit("absent", i) == 1)
        ids = materialize(both.select("block", absent.alias("absent")).where("absent != 0")
                          .select("block", F.explode(places).alias("place"))
                          .select((F.shiftleft("block", 6) + F.col("place")).alias("ref_id")), "missing_ids")
        return refs.join(ids, "ref_id", "left_semi").groupBy("ref_id").agg(
            F.count(F.lit(1)).alias("referring_rows")).select(F.lit(kind).alias("kind"), "ref_id", "referring_rows")

    checks = [
        missing("order_without_customer", store.order_headers, "customer_id", store.customers, "customer_id"),
        missing("line_without_order", store.order_details, "order_id", store.order_headers, "order_id"),
        missing("line_without_product", store.order_details, "product_id", store.products, "product_id"),
        missing("payment_without_order", store.payments, "order_id", store.order_headers, "order_id"),
    ]
    return reduce(DataFrame.unionByName, checks)


def unused_products(products: DataFrame, order_details: DataFrame) -> DataFrame:
    """Products no order line uses (the ones a delete would succeed on), all columns."""
    used = order_details.where(F.col("product_id").isNotNull()).select("product_id").distinct()
    return products.join(used, "product_id", "left_anti")


def out_of_stock_sales(products: DataFrame, order_details: DataFrame) -> DataFrame:
    """Products with stock NULL or not above 0 that still appear on lines: ``product_id, name, stock, lines``."""
    shown_unavailable = products.where(F.col("stock").isNull() | (F.col("stock") <= 0)).select("product_id", "name", "stock")
    lines = order_details.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    return shown_unavailable.join(lines, "product_id", "inner").select("product_id", "name", "stock", "lines")


def price_mismatch_lines(order_details: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose sent unit price differs from the catalogue price, per (order, product, price)."""
    catalogue = products.where(F.col("price").isNotNull()).select("product_id", F.col("price").alias("list_price"))
    lines = order_details.where(F.col("unit_price").isNotNull()).select("order_id", "product_id", "unit_price")
    joined = lines.join(catalogue, "product_id", "inner").where(F.col("unit_price") != F.col("list_price"))
    grouped = joined.groupBy("order_id", "product_id", "unit_price", "list_price").agg(F.count(F.lit(1)).alias("lines"))
    return grouped.select("order_id", "product_id", "unit_price", "list_price", "lines",
                          (F.col("unit_price") - F.col("list_price")).cast("decimal(19,2)").alias("gap"))


def incomplete_checkouts(order_headers: DataFrame, order_details: DataFrame) -> DataFrame:
    """Orders with no lines at all: ``order_id, customer_id, order_date, status, total_amount``."""
    with_lines = order_details.select("order_id").distinct()
    return order_headers.join(with_lines, "order_id", "left_anti").select(
        "order_id", "customer_id", "order_date", "status", "total_amount")


def order_total_audit(order_headers: DataFrame, order_details: DataFrame) -> DataFrame:
    """Orders whose stored total differs from the sum of their line totals (NULL always differs)."""
    sums = order_details.groupBy("order_id").agg(
        F.sum("line_total").alias("__sum"), F.count(F.lit(1)).alias("line_count"))
    joined = order_headers.select("order_id", "total_amount").join(sums, "order_id", "left")
    line_sum = F.coalesce(F.col("__sum"), F.lit(0)).cast(MONEY_SUM)
    out = joined.select(
        "order_id", F.col("total_amount").alias("stored_total"), line_sum.alias("line_sum"),
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"))
    return out.where(F.col("stored_total").isNull() | (F.col("stored_total") != F.col("line_sum")))


def payment_reconciliation(order_headers: DataFrame, payments: DataFrame) -> DataFrame:
    """Every order against its payments: ``payments, paid_amount`` and a verdict."""
    paid = payments.groupBy("order_id").agg(F.count(F.lit(1)).alias("__n"), F.sum("amount").alias("__sum"))
    joined = order_headers.select("order_id", "status", "total_amount").join(paid, "order_id", "left")
    n = F.coalesce("__n", F.lit(0)).cast("bigint")
    amount = F.coalesce("__sum", F.lit(0)).cast(MONEY_SUM)
    verdict = (F.when(n == 0, F.lit("unpaid"))
                .when(F.col("total_amount").isNull(), F.lit("no_total"))
                .when(amount == F.col("total_amount"), F.lit("paid"))
                .when(amount < F.col("total_amount"), F.lit("underpaid"))
                .otherwise(F.lit("overpaid")))
    return joined.select("order_id", "status", "total_amount", n.alias("payments"),
                         amount.alias("paid_amount"), verdict.alias("verdict"))


def payment_method_mix(payments: DataFrame) -> DataFrame:
    """Payments and amounts per lower-cased (untrimmed) method, with whether checkout accepts it."""
    grouped = payments.groupBy(method_key("method").alias("method_key")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").cast(MONEY_SUM).alias("amount"))
    accepted = F.coalesce(F.col("method_key").isin(*ACCEPTED_METHODS), F.lit(False))
    return grouped.withColumn("accepted", accepted)


def duplicate_customer_emails(customers: DataFrame) -> DataFrame:
    """Email keys (trimmed, lower-cased) held by two or more customers, with their sorted ids."""
    keyed = customers.select(folded_key("email").alias("email_key"), "customer_id").where(F.col("email_key").isNotNull())
    grouped = keyed.groupBy("email_key").agg(
        F.count(F.lit(1)).alias("customers"),
        F.array_sort(F.collect_list("customer_id")).alias("customer_ids"),
        F.min("customer_id").alias("first_id"))
    return grouped.where(F.col("customers") >= 2)


def duplicate_product_names(products: DataFrame) -> DataFrame:
    """Name keys (trimmed, lower-cased) used by two or more products, with ids and price range."""
    keyed = products.select(folded_key("name").alias("name_key"), "product_id", "price").where(F.col("name_key").isNotNull())
    grouped = keyed.groupBy("name_key").agg(
        F.count(F.lit(1)).alias("products"),
        F.array_sort(F.collect_list("product_id")).alias("product_ids"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"))
    return grouped.where(F.col("products") >= 2)


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """``table_name, column_name, row_count, null_count, distinct_count`` for every column of ``df``.

    One aggregate pass per table; distinct counts are exact.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count(F.col(c)).alias(f"__nn{i}"))
        aggs.append(F.countDistinct(F.col(c)).alias(f"__d{i}"))
    stats = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column_name"),
                        (F.col("__rows") - F.col(f"__nn{i}")).alias("null_count"),
                        F.col(f"__d{i}").alias("distinct_count")) for i, c in enumerate(df.columns)]
    exploded = stats.select(F.col("__rows").alias("row_count"), F.explode(F.array(*entries)).alias("e"))
    return exploded.select(F.lit(table_name).alias("table_name"), "e.column_name", "row_count",
                           F.col("e.null_count").cast("bigint").alias("null_count"),
                           F.col("e.distinct_count").cast("bigint").alias("distinct_count"))


def table_quality_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Column profiles of several tables, one row per table and column."""
    return reduce(DataFrame.unionByName, [column_profile(df, name) for name, df in tables.items()])


# Reference SQL (DuckDB) for the tests: the same results stated directly.
_WHITE = "[\\s\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"


def _folded_sql(x: str) -> str:
    return f"nullif(lower(regexp_replace({x}, '^{_WHITE}+|{_WHITE}+$', '', 'g')), '')"


ORPHAN_ROWS_SQL = """
SELECT 'order_without_customer' AS kind, customer_id AS ref_id, count(*)::BIGINT AS referring_rows FROM order_headers
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers) GROUP BY 2
UNION ALL
SELECT 'line_without_order', order_id, count(*) FROM order_details
WHERE order_id NOT IN (SELECT order_id FROM order_headers) GROUP BY 2
UNION ALL
SELECT 'line_without_product', product_id, count(*) FROM order_details
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products) GROUP BY 2
UNION ALL
SELECT 'payment_without_order', order_id, count(*) FROM payments
WHERE order_id NOT IN (SELECT order_id FROM order_headers) GROUP BY 2
"""

UNUSED_PRODUCTS_SQL = """
SELECT * FROM products WHERE product_id NOT IN (SELECT product_id FROM order_details WHERE product_id IS NOT NULL)
"""

OUT_OF_STOCK_SALES_SQL = """
SELECT p.product_id, p.name, p.stock, count(*)::BIGINT AS lines
FROM products p JOIN order_details d ON d.product_id = p.product_id
WHERE p.stock IS NULL OR p.stock <= 0 GROUP BY 1, 2, 3
"""

PRICE_MISMATCH_LINES_SQL = """
SELECT d.order_id, d.product_id, d.unit_price, p.price AS list_price, count(*)::BIGINT AS lines,
       (d.unit_price - p.price)::DECIMAL(19,2) AS gap
FROM order_details d JOIN products p ON d.product_id = p.product_id
WHERE d.unit_price IS NOT NULL AND p.price IS NOT NULL AND d.unit_price <> p.price
GROUP BY 1, 2, 3, 4
"""

INCOMPLETE_CHECKOUTS_SQL = """
SELECT order_id, customer_id, order_date, status, total_amount FROM order_headers
WHERE order_id NOT IN (SELECT order_id FROM order_details)
"""

ORDER_TOTAL_AUDIT_SQL = """
SELECT * FROM (
  SELECT o.order_id, o.total_amount AS stored_total, coalesce(sum(d.line_total), 0)::DECIMAL(38,2) AS line_sum,
         count(d.order_id)::BIGINT AS line_count
  FROM order_headers o LEFT JOIN order_details d ON d.order_id = o.order_id GROUP BY 1, 2)
WHERE stored_total IS NULL OR stored_total <> line_sum
"""

PAYMENT_RECONCILIATION_SQL = """
SELECT order_id, status, total_amount, payments, paid_amount,
       CASE WHEN payments = 0 THEN 'unpaid' WHEN total_amount IS NULL THEN 'no_total'
            WHEN paid_amount = total_amount THEN 'paid' WHEN paid_amount < total_amount THEN 'underpaid'
            ELSE 'overpaid' END AS verdict
FROM (SELECT o.order_id, o.status, o.total_amount, count(p.order_id)::BIGINT AS payments,
             coalesce(sum(p.amount), 0)::DECIMAL(38,2) AS paid_amount
      FROM order_headers o LEFT JOIN payments p ON p.order_id = o.order_id GROUP BY 1, 2, 3)
"""

PAYMENT_METHOD_MIX_SQL = """
SELECT lower(method) AS method_key, count(*)::BIGINT AS payments, sum(amount)::DECIMAL(38,2) AS amount,
       coalesce(lower(method) IN ('kaspi', 'card', 'cash'), false) AS accepted
FROM payments GROUP BY 1
"""

DUPLICATE_CUSTOMER_EMAILS_SQL = f"""
SELECT email_key, count(*)::BIGINT AS customers, list(customer_id ORDER BY customer_id) AS customer_ids,
       min(customer_id) AS first_id
FROM (SELECT {_folded_sql('email')} AS email_key, customer_id FROM customers)
WHERE email_key IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""

DUPLICATE_PRODUCT_NAMES_SQL = f"""
SELECT name_key, count(*)::BIGINT AS products, list(product_id ORDER BY product_id) AS product_ids,
       min(price) AS min_price, max(price) AS max_price
FROM (SELECT {_folded_sql('name')} AS name_key, product_id, price FROM products)
WHERE name_key IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""

_PROFILED = {
    "customers": ["customer_id", "first_name", "last_name", "email", "phone", "created_at"],
    "products": ["product_id", "name", "price", "stock"],
    "order_headers": ["order_id", "customer_id", "order_date", "status", "total_amount"],
    "order_details": ["order_id", "product_id", "quantity", "unit_price", "line_total"],
    "payments": ["order_id", "amount", "method"],
    "signup_requests": ["request_id", "received_at", "requested_at", "body"],
    "product_requests": ["request_id", "received_at", "requested_at", "body"],
    "purchase_requests": ["request_id", "received_at", "requested_at", "body"],
    "delete_requests": ["request_id", "received_at", "product_ref"],
}

TABLE_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*)::BIGINT AS row_count, "
    f"(count(*) - count({c}))::BIGINT AS null_count, count(DISTINCT {c})::BIGINT AS distinct_count FROM {t}"
    for t, cols in _PROFILED.items() for c in cols)
