"""Order list, purchase history, best sellers and dashboard figures."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kassaflow.operators.product_list import product_lists
from kassaflow.operators.sequence import with_group_sequence, with_position
from kassaflow.sources.store import Store

MONEY_SUM = "decimal(38,2)"
NO_DATE = 2**31 - 1  # beyond every day number


def _day(time: str) -> Column:
    return F.unix_date(F.to_date(time))


def name_line_counts(order_details: DataFrame, products: DataFrame) -> DataFrame:
    """``name, line_count``: order lines per product name; lines of unknown products are left out.

    Names are compared exactly; products sharing a name are pooled and NULL names
    form one group. Lines are counted per product id first (partial aggregation
    absorbs a hot product), then the small per-product table is joined to names.
    """
    per_product = order_details.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"))
    return _by_name(per_product, products)


def _by_name(per_product: DataFrame, products: DataFrame) -> DataFrame:
    named = per_product.join(products.select("product_id", "name"), "product_id", "inner")
    return named.groupBy("name").agg(F.sum("lines").cast("bigint").alias("line_count"))


def top_by_lines(per_product: DataFrame, products: DataFrame) -> DataFrame:
    """``name, line_count`` from lines counted by product (``product_id, lines``), best-selling name first."""
    return _by_name(per_product, products).orderBy(F.col("line_count").desc(), F.col("name").asc_nulls_first())


def top_products_k(order_details: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` names with most lines: ``rank, name, line_count``; ties by name, NULL first."""
    ranked = name_line_counts(order_details, products).orderBy(
        F.col("line_count").desc(), F.col("name").asc_nulls_first()).limit(k)
    # At most k rows remain, so numbering them in one task is cheap.
    w = Window.orderBy(F.col("line_count").desc(), F.col("name").asc_nulls_first())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "name", "line_count")


def top_product(order_details: DataFrame, products: DataFrame) -> DataFrame:
    """The best-selling name as one row ``name, line_count``; no row when no line has a known product."""
    return (name_line_counts(order_details, products)
            .orderBy(F.col("line_count").desc(), F.col("name").asc_nulls_first())
            .limit(1))


def store_figures(store: Store) -> DataFrame:
    """One row: ``clients_count, orders_count, total_revenue, new_count, paid_count`` from one read of each table.

    Orders are aggregated per customer id (count, revenue, 'New' and 'Paid'
    counts) and customers are counted per id; a full outer join of the two small
    tables lines them up. Totals take every order, whatever its customer; status
    counts only those of known customers.
    """
    per_customer = store.order_headers.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("__n"),
        F.sum("total_amount").alias("__revenue"),
        F.count_if(F.col("status") == "New").alias("__new"),
        F.count_if(F.col("status") == "Paid").alias("__paid"))
    people = store.customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("__people"))
    lined = per_customer.join(people, "customer_id", "full_outer")
    known = F.col("__people").isNotNull()
    return lined.agg(
        F.coalesce(F.sum("__people"), F.lit(0)).cast("bigint").alias("clients_count"),
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("orders_count"),
        F.sum("__revenue").cast(MONEY_SUM).alias("total_revenue"),
        F.coalesce(F.sum(F.when(known, F.col("__new"))), F.lit(0)).cast("bigint").alias("new_count"),
        F.coalesce(F.sum(F.when(known, F.col("__paid"))), F.lit(0)).cast("bigint").alias("paid_count"))


def dashboard_stats(store: Store) -> DataFrame:
    """One row: ``clients_count, orders_count, total_revenue, top_product``.

    Revenue sums the stored totals of every order, unpaid and orphan ones
    included. Only one row reaches the driver.
    """
    top = top_product(store.order_details, store.products).select("name")
    clients = store.customers.agg(F.count(F.lit(1)))
    return store.order_headers.agg(
        F.count(F.lit(1)).alias("orders_count"), F.sum("total_amount").cast(MONEY_SUM).alias("total_revenue")).select(
        clients.scalar().alias("clients_count"), "orders_count", "total_revenue", top.scalar().alias("top_product"))


SUMMARY_COLUMNS = ["order_id", "first_name", "last_name", "order_date", "total_amount", "status", "product_list"]


def known_orders(store: Store) -> DataFrame:
    """Orders of known customers with the customer's name: an order summary without product lists."""
    orders = store.order_headers.select("order_id", "customer_id", "order_date", "total_amount", "status")
    people = store.customers.select("customer_id", "first_name", "last_name")
    return orders.join(people, "customer_id", "inner").drop("customer_id")


def numbered_orders(store: Store) -> DataFrame:
    """``known_orders`` with their ``position``: newest first, NULL dates last, ties by order id."""
    return with_position(known_orders(store), [F.col("order_date").desc_nulls_last(), F.col("order_id").asc()])


def order_summary_rows(store: Store) -> DataFrame:
    """The rows of ``order_summary`` without their positions."""
    lists = product_lists(store.order_details, store.products)
    return known_orders(store).join(lists, "order_id", "left").select(*SUMMARY_COLUMNS)


def order_summary(store: Store) -> DataFrame:
    """Admin order list: orders of known customers with names, product list and ``position``.

    Position is newest first, NULL dates last, ties by order id. Orders are numbered
    before they meet their product lists, because a range sort reads its input twice.
    """
    lists = product_lists(store.order_details, store.products)
    return numbered_orders(store).join(lists, "order_id", "left").select(*SUMMARY_COLUMNS, "position")


def customer_orders(store: Store, ids: Iterable[int] | None = None) -> DataFrame:
    """Purchase history of every customer id found on orders (no customer join), or of ``ids`` only.

    ``position`` numbers each customer's orders newest first, NULL dates last, ties
    by order id; each task numbers a customer's orders of one day (see
    ``with_group_sequence``). Orders are numbered from the order table alone, then
    joined to their product lists. With ``ids`` the filter reaches the order scan,
    and since positions are per customer the numbers are the same as without it.
    """
    orders = store.order_headers.where(F.col("customer_id").isNotNull())
    if ids is not None:
        orders = orders.where(F.col("customer_id").isin(sorted({int(i) for i in ids})))
    orders = orders.select("customer_id", "order_id", "order_date", "total_amount", "status")
    newest_day_first = F.coalesce(-_day("order_date"), F.lit(NO_DATE))
    numbered = with_group_sequence(orders, ["customer_id"], newest_day_first,
                                   [F.col("order_date").desc_nulls_last(), F.col("order_id").asc()])
    lists = product_lists(store.order_details, store.products)
    out = numbered.join(lists, "order_id", "left")
    return out.select("customer_id", "order_id", "order_date", "total_amount", "status", "product_list", "position")


def order_status_counts(order_headers: DataFrame, customers: DataFrame) -> DataFrame:
    """One row ``new_count, paid_count`` over orders of known customers; exact, case-sensitive match.

    Orders are counted per customer first (map-side partial aggregation), so the
    semi-join with customers sees one row per buyer, however many orders a hot
    account has.
    """
    per_customer = order_headers.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count_if(F.col("status") == "New").alias("__new"),
        F.count_if(F.col("status") == "Paid").alias("__paid"))
    known = per_customer.join(customers.select("customer_id"), "customer_id", "left_semi")
    return known.agg(
        F.coalesce(F.sum("__new"), F.lit(0)).cast("bigint").alias("new_count"),
        F.coalesce(F.sum("__paid"), F.lit(0)).cast("bigint").alias("paid_count"))


def dashboard_refresh(store: Store) -> DataFrame:
    """All six dashboard figures from one read of each table (see ``store_figures``)."""
    top = top_product(store.order_details, store.products).select("name")
    return store_figures(store).select(
        "clients_count", "orders_count", "total_revenue", top.scalar().alias("top_product"),
        "new_count", "paid_count")


def latest_order_per_customer(order_headers: DataFrame) -> DataFrame:
    """Each customer's first history row: latest order date (NULL dates last), ties by smallest id.

    A max over a struct keeps this a plain aggregate with map-side partial
    results, so a customer with millions of orders costs one row per task.
    """
    rank_key = F.struct(
        F.col("order_date").isNotNull().alias("dated"),
        F.col("order_date").alias("d"),
        (-F.col("order_id")).alias("neg_id"))
    best = order_headers.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max_by(F.struct("order_id", "order_date", "status", "total_amount"), rank_key).alias("o"))
    return best.select("customer_id", "o.order_id", "o.order_date", "o.status", "o.total_amount")


def running_spend_per_customer(order_headers: DataFrame) -> DataFrame:
    """``customer_id, order_id, order_number, running_spend`` by order date (NULL first), then id."""
    orders = order_headers.where(F.col("customer_id").isNotNull()).select("customer_id", "order_id", "order_date", "total_amount")
    out = with_group_sequence(orders, ["customer_id"], F.coalesce(_day("order_date"), F.lit(-NO_DATE)),
                              [F.col("order_date").asc_nulls_first(), F.col("order_id").asc()],
                              name="order_number", running={"running_spend": F.col("total_amount")})
    return out.select("customer_id", "order_id", "order_number",
                      F.col("running_spend").cast(MONEY_SUM).alias("running_spend"))


# Reference SQL (DuckDB) for the tests: the same results stated directly.
_NAME_LINES_SQL = """
SELECT p.name, count(*)::BIGINT AS line_count
FROM order_details d JOIN products p ON d.product_id = p.product_id
GROUP BY p.name
"""

_PRODUCT_LISTS_SQL = """
SELECT d.order_id, string_agg(p.name, ', ' ORDER BY p.name) AS product_list
FROM order_details d JOIN products p ON d.product_id = p.product_id
WHERE p.name IS NOT NULL
GROUP BY d.order_id
"""

TOP_PRODUCT_SQL = f"""
SELECT name, line_count FROM ({_NAME_LINES_SQL}) ORDER BY line_count DESC, name ASC NULLS FIRST LIMIT 1
"""

TOP_PRODUCTS_K_SQL = f"""
SELECT rank, name, line_count FROM (
  SELECT row_number() OVER (ORDER BY line_count DESC, name ASC NULLS FIRST)::INTEGER AS rank, name, line_count
  FROM ({_NAME_LINES_SQL})) WHERE rank <= 10
"""

DASHBOARD_STATS_SQL = f"""
SELECT (SELECT count(*) FROM customers)::BIGINT AS clients_count,
       (SELECT count(*) FROM order_headers)::BIGINT AS orders_count,
       (SELECT sum(total_amount) FROM order_headers)::DECIMAL(38,2) AS total_revenue,
       (SELECT name FROM ({_NAME_LINES_SQL}) ORDER BY line_count DESC, name ASC NULLS FIRST LIMIT 1) AS top_product
"""

ORDER_STATUS_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE status = 'New')::BIGINT AS new_count,
       count(*) FILTER (WHERE status = 'Paid')::BIGINT AS paid_count
FROM order_headers WHERE customer_id IN (SELECT customer_id FROM customers)
"""

DASHBOARD_REFRESH_SQL = f"""
SELECT s.*, c.new_count, c.paid_count FROM ({DASHBOARD_STATS_SQL}) s, ({ORDER_STATUS_COUNTS_SQL}) c
"""

ORDER_SUMMARY_SQL = f"""
SELECT o.order_id, c.first_name, c.last_name, o.order_date, o.total_amount, o.status, l.product_list,
       row_number() OVER (ORDER BY o.order_date DESC NULLS LAST, o.order_id) AS position
FROM order_headers o
JOIN customers c ON o.customer_id = c.customer_id
LEFT JOIN ({_PRODUCT_LISTS_SQL}) l ON l.order_id = o.order_id
"""

CUSTOMER_ORDERS_SQL = f"""
SELECT o.customer_id, o.order_id, o.order_date, o.total_amount, o.status, l.product_list,
       row_number() OVER (PARTITION BY o.customer_id ORDER BY o.order_date DESC NULLS LAST, o.order_id) AS position
FROM order_headers o LEFT JOIN ({_PRODUCT_LISTS_SQL}) l ON l.order_id = o.order_id
WHERE o.customer_id IS NOT NULL
"""

LATEST_ORDER_PER_CUSTOMER_SQL = """
SELECT customer_id, order_id, order_date, status, total_amount FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC NULLS LAST, order_id) AS rn
  FROM order_headers WHERE customer_id IS NOT NULL) WHERE rn = 1
"""

RUNNING_SPEND_PER_CUSTOMER_SQL = """
SELECT customer_id, order_id, row_number() OVER w AS order_number,
       coalesce(sum(total_amount) OVER w, 0)::DECIMAL(38,2) AS running_spend
FROM order_headers WHERE customer_id IS NOT NULL
WINDOW w AS (PARTITION BY customer_id ORDER BY order_date ASC NULLS FIRST, order_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
