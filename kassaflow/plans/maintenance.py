"""Table repair jobs: order totals from lines, the payment rule, and summary refresh.

Each job has two results, the changes and the updated table. Both come from one join, which is written once.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassaflow.operators.product_list import keyed_product_lists, list_keys, product_lists
from kassaflow.operators.sequence import materialize
from kassaflow.plans.orders import SUMMARY_COLUMNS, numbered_orders
from kassaflow.sources.store import Store


def recompute_order_totals(order_headers: DataFrame, order_details: DataFrame,
                           chosen: Iterable[int] | None = None) -> tuple[DataFrame, DataFrame]:
    """Set each chosen order's total to the sum of its line totals; other orders keep theirs.

    Returns ``(changes, updated_headers)``. ``changes`` is ``order_id, old_total,
    new_total`` for every order. A chosen order with no line, or only NULL line
    totals, gets NULL (a plain coalesce would wrongly keep the old total). Lines
    are summed per order before the join, and only chosen orders' lines are read.
    Running the job on its own output changes nothing.
    """
    lines = order_details.select("order_id", "line_total")
    picked = None
    if chosen is not None:
        picked = sorted({int(i) for i in chosen})
        lines = lines.where(F.col("order_id").isin(picked))
    sums = lines.groupBy("order_id").agg(F.sum("line_total").alias("__line_sum"))
    joined = order_headers.join(sums, "order_id", "left")
    is_chosen = F.lit(True) if picked is None else F.col("order_id").isin(picked)
    new_total = F.when(is_chosen, F.col("__line_sum").cast("decimal(18,2)")).otherwise(F.col("total_amount"))
    joined = materialize(joined.withColumn("__new_total", new_total), "order_totals")
    changes = joined.select("order_id", F.col("total_amount").alias("old_total"), F.col("__new_total").alias("new_total"))
    updated = joined.withColumn("total_amount", F.col("__new_total")).select(*order_headers.columns)
    return changes, updated


def mark_orders_paid(order_headers: DataFrame, payments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every order with at least one payment gets status 'Paid'; others keep theirs.

    Returns ``(changes, updated_headers)``; ``changes`` is ``order_id, old_status,
    new_status``. Payments are reduced to distinct order ids before the join, so
    several payments never repeat an order, and payments of unknown orders
    change nothing.
    """
    paid = payments.select("order_id").distinct().withColumn("__paid", F.lit(True))
    joined = order_headers.join(paid, "order_id", "left")
    new_status = F.when(F.col("__paid"), F.lit("Paid")).otherwise(F.col("status"))
    joined = materialize(joined.withColumn("__new_status", new_status), "order_status")
    changes = joined.select("order_id", F.col("status").alias("old_status"), F.col("__new_status").alias("new_status"))
    updated = joined.withColumn("status", F.col("__new_status")).select(*order_headers.columns)
    return changes, updated


def order_summary_to_store(store: Store) -> DataFrame:
    """The order summary with a ``list_key`` for each order, by which a later refresh sees changed product lists."""
    lists = keyed_product_lists(store.order_details, store.products)
    return numbered_orders(store).join(lists, "order_id", "left").select(*SUMMARY_COLUMNS, "position", "list_key")


def refresh_order_summary(store: Store, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bring a stored order summary up to date with the current tables.

    The current orders are compared with the stored ones by ``order_id``: new orders are inserted, changed ones
    replaced, orders that no longer qualify removed, and unchanged rows kept as stored. Product lists are built
    only for orders whose ``list_key`` differs from the stored one; a summary stored without keys gets all its
    lists anew. Positions are numbered anew, since an inserted order moves every later one.

    Rows are kept short on their way: orders are numbered before they meet their product lists, keys are compared
    by themselves, and of a stored row only its list and a hash of the other values are joined.

    Returns ``(refreshed, changes)``. ``refreshed`` has the columns of ``order_summary_to_store``; ``changes`` is
    ``order_id, change`` with 'insert', 'update' or 'delete' for rows that differ.
    """
    current = numbered_orders(store)
    if dict(stored.dtypes).get("list_key") != "bigint":
        stored = stored.withColumn("list_key", F.lit(None).cast("bigint"))
    keys = (current.select("order_id").join(list_keys(store.order_details, store.products), "order_id")
            .join(stored.select("order_id", F.col("list_key").alias("old_key")), "order_id", "left"))
    keys = materialize(keys.select("order_id", "list_key", (~F.col("list_key").eqNullSafe(F.col("old_key"))).alias("relisted")),
                       "list_keys")
    relisted = keys.where("relisted").select("order_id")
    lists = product_lists(store.order_details.join(relisted, "order_id", "left_semi"), store.products)

    values = SUMMARY_COLUMNS[1:-1]

    def code(rows: DataFrame) -> Column:
        """A hash of a row's values; NULLs count by their column, which a hash of the values alone would skip."""
        typed = [rows[c].cast(current.schema[c].dataType) for c in values]
        return F.xxhash64(F.array(*[c.isNull() for c in typed]), *typed)

    old = stored.select(F.col("order_id").alias("old_order_id"), code(stored).alias("old_code"),
                        F.col("product_list").alias("old_list"))
    merged = current.join(keys, "order_id", "left").join(lists, "order_id", "left")
    merged = merged.withColumn("code", code(merged)).join(old, F.col("order_id") == F.col("old_order_id"), "full_outer")
    merged = merged.withColumn("product_list", F.when(F.col("relisted"), F.col("product_list"))
                               .when(F.col("list_key").isNotNull(), F.col("old_list")))
    same = (F.col("code") == F.col("old_code")) & F.col("product_list").eqNullSafe(F.col("old_list"))
    change = (F.when(F.col("order_id").isNull(), F.lit("delete"))
              .when(F.col("old_order_id").isNull(), F.lit("insert"))
              .when(~same, F.lit("update")))
    merged = materialize(merged.select(F.coalesce("order_id", "old_order_id").alias("order_id"), *values, "product_list",
                                       "position", "list_key", change.alias("change")), "summary_changes")
    changes = merged.where(F.col("change").isNotNull()).select("order_id", "change")
    return merged.where(~F.col("change").eqNullSafe("delete")).drop("change"), changes


# Reference SQL (DuckDB) for the tests: the same results stated directly (every order chosen).
RECOMPUTE_ORDER_TOTALS_SQL = """
SELECT o.order_id, o.total_amount AS old_total, s.line_sum::DECIMAL(18,2) AS new_total
FROM order_headers o
LEFT JOIN (SELECT order_id, sum(line_total) AS line_sum FROM order_details GROUP BY order_id) s
  ON s.order_id = o.order_id
"""

MARK_ORDERS_PAID_SQL = """
SELECT order_id, status AS old_status,
       CASE WHEN order_id IN (SELECT order_id FROM payments) THEN 'Paid' ELSE status END AS new_status
FROM order_headers
"""
