"""Sales, revenue and customer analytics over the store tables.

All of these are grouped aggregates with map-side partial aggregation, so a hot
key (the corporate account, the best-selling product) costs one partial row per
task instead of a skewed shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


MONEY_SUM = "decimal(38,2)"


def revenue_by_month(order_headers: DataFrame) -> DataFrame:
    """``month, orders, revenue, paid_orders`` per calendar month of dated orders."""
    dated = order_headers.where(F.col("order_date").isNotNull())
    return dated.groupBy(F.trunc("order_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").cast(MONEY_SUM).alias("revenue"),
        F.count_if(F.col("status") == "Paid").cast("bigint").alias("paid_orders"))


def daily_status_counts(order_headers: DataFrame) -> DataFrame:
    """``day, status, orders``: statuses exactly as stored, NULL being its own group."""
    dated = order_headers.where(F.col("order_date").isNotNull())
    return dated.groupBy(F.to_date("order_date").alias("day"), "status").agg(F.count(F.lit(1)).alias("orders"))


def product_sales(order_details: DataFrame, products: DataFrame) -> DataFrame:
    """Per product id on lines: ``name, lines, units, revenue, orders`` (distinct orders).

    Products missing from the catalogue get a NULL name. The distinct order count
    is planned by Spark as a two-level aggregate keyed by (product, order) first,
    so the hot product does not land in one task.
    """
    lines = order_details.where(F.col("product_id").isNotNull())
    sales = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
        F.sum("line_total").cast(MONEY_SUM).alias("revenue"),
        F.countDistinct("order_id").alias("orders"))
    named = sales.join(products.select("product_id", "name"), "product_id", "left")
    return named.select("product_id", "name", "lines", "units", "revenue", "orders")


def customer_lifetime_value(customers: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Per customer: ``orders, spend, first_order, last_order``; customers without orders included."""
    per_customer = order_headers.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").alias("spend"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"))
    joined = customers.select("customer_id").join(per_customer, "customer_id", "left")
    return joined.select(
        "customer_id",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("spend", F.lit(0)).cast(MONEY_SUM).alias("spend"),
        "first_order", "last_order")


def customer_cohort_retention(customers: DataFrame, order_headers: DataFrame) -> DataFrame:
    """``cohort_month, months_since, cohort_size, active_customers`` for monthly sign-up cohorts.

    Orders are reduced to each customer's set of active months (bounded by the time
    span) with one shuffle by customer, which the join to the customers' cohorts
    reuses; the corporate account contributes one row, not its orders.
    """
    cohorts = customers.where(F.col("created_at").isNotNull()).select(
        "customer_id", F.trunc("created_at", "month").alias("cohort_month"))
    months = (order_headers.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
              .groupBy("customer_id").agg(F.collect_set(F.trunc("order_date", "month")).alias("__months")))
    joined = months.join(cohorts, "customer_id", "inner").select(
        "cohort_month", F.explode("__months").alias("order_month"))
    months_since = (F.year("order_month") - F.year("cohort_month")) * 12 + F.month("order_month") - F.month("cohort_month")
    counts = joined.groupBy("cohort_month", months_since.cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, "cohort_month", "inner").select(
        "cohort_month", "months_since", "cohort_size", "active_customers")


def basket_pairs(order_details: DataFrame, products: DataFrame, min_orders: int = 2) -> DataFrame:
    """Pairs of distinct product names bought in the same order: ``name_a, name_b, orders``.

    1. Each order's lines become its sorted set of distinct names (one shuffle by
       order), so repeated lines and a hot product collapse first.
    2. Identical baskets are counted together (a map-side partial aggregate), and
       baskets with a single name are dropped. The catalogue is fixed while orders
       grow, so most orders repeat a basket seen before.
    3. Pairs are generated once per distinct basket and summed with the basket's order
       count: first a row for each name, then one for each later name, so that no row
       holds more than one basket's names. There is no self-join and no pair is formed
       per order.
    """
    names = products.select("product_id", "name").where(F.col("name").isNotNull())
    baskets = (order_details.select("order_id", "product_id").join(names, "product_id", "inner")
               .groupBy("order_id").agg(F.array_sort(F.collect_set("name")).alias("__names")))
    weighted = baskets.where(F.size("__names") >= 2).groupBy("__names").agg(F.count(F.lit(1)).alias("__orders"))
    firsts = weighted.select("__names", "__orders", F.posexplode("__names").alias("__place", "name_a"))
    exploded = firsts.select(
        "name_a", F.explode(F.slice("__names", F.col("__place") + 2, F.size("__names"))).alias("name_b"), "__orders")
    return (exploded.groupBy("name_a", "name_b").agg(F.sum("__orders").alias("orders"))
            .where(F.col("orders") >= min_orders))


# Reference SQL (DuckDB) for the tests: the same results stated directly.
REVENUE_BY_MONTH_SQL = """
SELECT date_trunc('month', order_date)::DATE AS month, count(*)::BIGINT AS orders,
       sum(total_amount)::DECIMAL(38,2) AS revenue, count(*) FILTER (WHERE status = 'Paid')::BIGINT AS paid_orders
FROM order_headers WHERE order_date IS NOT NULL GROUP BY 1
"""

DAILY_STATUS_COUNTS_SQL = """
SELECT order_date::DATE AS day, status, count(*)::BIGINT AS orders
FROM order_headers WHERE order_date IS NOT NULL GROUP BY 1, 2
"""

PRODUCT_SALES_SQL = """
SELECT d.product_id, p.name, count(*)::BIGINT AS lines, coalesce(sum(d.quantity), 0)::BIGINT AS units,
       sum(d.line_total)::DECIMAL(38,2) AS revenue, count(DISTINCT d.order_id)::BIGINT AS orders
FROM order_details d LEFT JOIN products p ON d.product_id = p.product_id
WHERE d.product_id IS NOT NULL GROUP BY d.product_id, p.name
"""

CUSTOMER_LIFETIME_VALUE_SQL = """
SELECT c.customer_id, count(o.order_id)::BIGINT AS orders, coalesce(sum(o.total_amount), 0)::DECIMAL(38,2) AS spend,
       min(o.order_date) AS first_order, max(o.order_date) AS last_order
FROM customers c LEFT JOIN order_headers o ON o.customer_id = c.customer_id
GROUP BY c.customer_id
"""

CUSTOMER_COHORT_RETENTION_SQL = """
WITH cohorts AS (
  SELECT customer_id, date_trunc('month', created_at)::DATE AS cohort_month FROM customers WHERE created_at IS NOT NULL),
sizes AS (SELECT cohort_month, count(*)::BIGINT AS cohort_size FROM cohorts GROUP BY 1),
active AS (
  SELECT DISTINCT o.customer_id, date_trunc('month', o.order_date)::DATE AS order_month
  FROM order_headers o WHERE o.order_date IS NOT NULL)
SELECT c.cohort_month, date_diff('month', c.cohort_month, a.order_month)::INTEGER AS months_since,
       s.cohort_size, count(*)::BIGINT AS active_customers
FROM active a JOIN cohorts c ON a.customer_id = c.customer_id JOIN sizes s ON s.cohort_month = c.cohort_month
GROUP BY 1, 2, 3
"""

BASKET_PAIRS_SQL = """
WITH baskets AS (
  SELECT DISTINCT d.order_id, p.name FROM order_details d JOIN products p ON d.product_id = p.product_id
  WHERE p.name IS NOT NULL)
SELECT a.name AS name_a, b.name AS name_b, count(*)::BIGINT AS orders
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.name < b.name
GROUP BY 1, 2 HAVING count(*) >= 2
"""
