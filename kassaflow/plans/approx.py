"""Approximate reach figures, quantiles, heavy hitters, sampling and outliers.

Sketch-based aggregates (HyperLogLog++ for distinct counts, Greenwald-Khanna for
quantiles) merge map-side, so their cost per group is a fixed-size buffer no
matter how many rows the group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kassaflow.operators.sequence import materialize
from kassaflow.plans.orders import name_line_counts

# 2^14 and 2^16 registers, standard deviations of about 0.8% and 0.4%. That leaves a
# margin of about six and five standard deviations against the error each figure
# tolerates (5% per product, 2% per day), even across 20,000 products or 730 days.
BUYERS_PER_PRODUCT_LOG_REGISTERS = 14
DAILY_BUYERS_RSD = 0.005
# Greenwald-Khanna accuracy: relative rank error 1/accuracy, well inside 1% of n.
QUANTILE_ACCURACY = 10_000


def approx_buyers_per_product(order_details: DataFrame, order_headers: DataFrame) -> DataFrame:
    """``product_id, buyers``: estimated distinct buyers per product.

    Lines are joined to their order's buyer on ``order_id`` (a key-to-key join of the
    two large tables); the hot product only grows its sketch, not its task.
    """
    lines = order_details.where(F.col("product_id").isNotNull()).select("order_id", "product_id")
    buyers = order_headers.where(F.col("customer_id").isNotNull()).select("order_id", "customer_id")
    joined = lines.join(buyers, "order_id", "inner")
    return joined.groupBy("product_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", BUYERS_PER_PRODUCT_LOG_REGISTERS)).alias("buyers"))


def approx_daily_buyers(order_headers: DataFrame) -> DataFrame:
    """``day, orders, buyers``: exact order count and estimated distinct buyers per day."""
    rows = order_headers.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
    return rows.groupBy(F.to_date("order_date").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_id", DAILY_BUYERS_RSD).alias("buyers"))


def order_value_quantiles(order_headers: DataFrame) -> DataFrame:
    """``month, orders, p50, p90, p99`` of stored order totals per calendar month."""
    rows = order_headers.where(F.col("order_date").isNotNull() & F.col("total_amount").isNotNull())
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    grouped = rows.groupBy(F.trunc("order_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), q.alias("q"))
    return grouped.select("month", "orders",
                          *[F.col("q")[i].cast("decimal(18,2)").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def heavy_hitter_products(order_details: DataFrame, products: DataFrame, share: float = 0.01) -> DataFrame:
    """Names carrying more than ``share`` of all counted order lines: ``name, approx_lines``.

    Names are few (bounded by the catalogue), so the per-name counts are exact and
    cheap: each task emits at most one partial count per product. The reported
    counts therefore have no error at all.
    """
    counts = name_line_counts(order_details, products)
    # One row per name (bounded by the catalogue), so a whole-table window is cheap.
    with_total = counts.withColumn("__total", F.sum("line_count").over(Window.partitionBy()))
    return with_total.where(F.col("line_count") > F.col("__total") * F.lit(share)).select(
        "name", F.col("line_count").alias("approx_lines"))


def sample_orders_by_status(order_headers: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Each order kept independently with probability ``fraction``, so every status gets the same share.

    The choice is a hash of (order id, seed), not a per-partition random stream,
    so the same seed and input give the same sample however the input is split.
    """
    bits = 52
    u = F.xxhash64(F.col("order_id"), F.lit(seed)).bitwiseAND(F.lit((1 << bits) - 1)) / F.lit(float(1 << bits))
    return order_headers.where(u < F.lit(fraction)).select(
        "order_id", "customer_id", "order_date", "status", "total_amount")


def lower_medians(values: DataFrame, group: str, value: str, margin: float = 0.01) -> DataFrame:
    """Exact lower median (the ceil(n/2)-th smallest ``value``) per ``group``: ``group, n, median``.

    1. A percentile sketch brackets the median of each group between two of its
       values, with a margin (1% of the group's rows) far beyond the sketch's rank
       error.
    2. One pass counts, per group, the rows below the bracket and the rows of each
       distinct value inside it. This small table is written once.
    3. The median is the first value inside the bracket whose cumulative count,
       added to the rows below, reaches ceil(n/2).

    A group whose bracket misses the median (never expected) is recounted over all
    its distinct values; that extra pass is only built when such a group exists.
    Groups must be few (calendar months here), since their table is broadcast.
    """
    lo_q, hi_q = min(max(0.5 - margin, 0.0), 1.0), min(max(0.5 + margin, 0.0), 1.0)
    stats = values.groupBy(group).agg(
        F.count(F.lit(1)).alias("__n"),
        F.percentile_approx(value, [lo_q, hi_q], QUANTILE_ACCURACY).alias("__b"))
    stats = materialize(stats.select(group, "__n", F.col("__b")[0].alias("__lo"), F.col("__b")[1].alias("__hi"),
                                     F.ceil(F.col("__n") / 2).alias("__rank")), "bracket")

    tagged = values.join(F.broadcast(stats), group)
    inside = (F.col(value) >= F.col("__lo")) & (F.col(value) <= F.col("__hi"))
    side = F.when(F.col(value) < F.col("__lo"), F.lit("below")).when(inside, F.lit("in")).otherwise(F.lit("above"))
    summary = materialize(
        tagged.groupBy(group, side.alias("__side"), F.when(inside, F.col(value)).alias(value))
        .agg(F.count(F.lit(1)).alias("__c")), "bracket_counts")

    below = summary.groupBy(group).agg(
        F.coalesce(F.sum(F.when(F.col("__side") == "below", F.col("__c"))), F.lit(0)).alias("__below"),
        F.coalesce(F.sum(F.when(F.col("__side") != "above", F.col("__c"))), F.lit(0)).alias("__upto"))
    checked = stats.join(below, group).select(
        group, "__rank", "__below",
        ((F.col("__below") < F.col("__rank")) & (F.col("__rank") <= F.col("__upto"))).alias("__ok"))

    candidates = (summary.where(F.col("__side") == "in")
                  .join(checked.where("__ok").select(group, "__below"), group)
                  .select(group, value, "__below", "__c"))
    missed = checked.where(~F.col("__ok")).select(group)
    if missed.limit(1).count() > 0:
        recount = (values.join(F.broadcast(missed), group, "left_semi")
                   .groupBy(group, value).agg(F.count(F.lit(1)).alias("__c"))
                   .withColumn("__below", F.lit(0).cast("bigint")))
        candidates = candidates.unionByName(recount)

    w = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    cum = candidates.withColumn("__cum", F.sum("__c").over(w) + F.col("__below"))
    medians = (cum.join(stats.select(group, "__rank", "__n"), group)
               .where(F.col("__cum") >= F.col("__rank"))
               .groupBy(group, "__n").agg(F.min(value).alias("median")))
    return medians.select(group, F.col("__n").alias("n"), "median")


def order_total_outliers(order_headers: DataFrame, factor: int = 10) -> DataFrame:
    """Orders whose total exceeds ``factor`` times their month's lower median (and 0).

    The lower median (the ceil(n/2)-th smallest total of the month) is exact; see
    ``lower_medians``.
    """
    rows = order_headers.where(F.col("order_date").isNotNull() & F.col("total_amount").isNotNull()).select(
        "order_id", F.trunc("order_date", "month").alias("month"), "total_amount")
    medians = lower_medians(rows.select("month", "total_amount"), "month", "total_amount").select(
        "month", F.col("median").alias("month_median"))
    joined = rows.join(F.broadcast(medians), "month", "inner")
    flagged = joined.where((F.col("total_amount") > F.col("month_median") * factor) & (F.col("total_amount") > 0))
    ratio = F.when(F.col("month_median") != 0,
                   F.col("total_amount").cast("double") / F.col("month_median").cast("double"))
    return flagged.select("order_id", "month", "total_amount", "month_median", ratio.alias("ratio"))


# Reference SQL (DuckDB) for the tests: the same results stated directly.
ORDER_TOTAL_OUTLIERS_SQL = """
WITH t AS (
  SELECT order_id, date_trunc('month', order_date)::DATE AS month, total_amount
  FROM order_headers WHERE order_date IS NOT NULL AND total_amount IS NOT NULL),
r AS (SELECT month, total_amount, row_number() OVER (PARTITION BY month ORDER BY total_amount) AS rn,
             count(*) OVER (PARTITION BY month) AS n FROM t),
m AS (SELECT month, total_amount AS month_median FROM r WHERE rn = ceil(n / 2))
SELECT t.order_id, t.month, t.total_amount, m.month_median,
       CASE WHEN m.month_median <> 0 THEN t.total_amount::DOUBLE / m.month_median::DOUBLE END AS ratio
FROM t JOIN m ON t.month = m.month
WHERE t.total_amount > m.month_median * 10 AND t.total_amount > 0
"""
