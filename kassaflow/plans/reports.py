"""Display text of the store's pages as table projections, and literal search over it.

The pages search the text they show, not the stored columns, so the search jobs
filter these projections. Everything is a narrow projection over a query result:
no extra shuffle beyond the query itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassaflow.functions import text as tx
from kassaflow.plans import intake
from kassaflow.plans import orders as order_plans
from kassaflow.sources import requests
from kassaflow.sources.store import Store


def customer_labels(customers: DataFrame) -> DataFrame:
    """``customer_id, label``: last name then first name."""
    return customers.select("customer_id", tx.joined_name("last_name", "first_name").alias("label"))


def customer_profiles(customers: DataFrame) -> DataFrame:
    """``customer_id, display_name, email, initial``: first name first; initial is the first code point."""
    first = F.col("first_name")
    return customers.select(
        "customer_id",
        tx.joined_name("first_name", "last_name").alias("display_name"),
        "email",
        F.when(F.length(first) > 0, F.substring(first, 1, 1)).alias("initial"))


def customer_report(customers: DataFrame) -> DataFrame:
    """Contact list: ``customer_id, ref, full_name, phone, email``."""
    return customers.select(
        "customer_id",
        tx.ref_text("customer_id").alias("ref"),
        tx.joined_name("last_name", "first_name").alias("full_name"),
        "phone", "email")


def order_report_from(summary: DataFrame) -> DataFrame:
    """Order list text from ``order_summary`` rows."""
    return summary.select(
        "order_id",
        tx.ref_text("order_id").alias("ref"),
        tx.day_text("order_date").alias("day"),
        tx.joined_name("last_name", "first_name").alias("full_name"),
        tx.or_placeholder("product_list", tx.NO_PRODUCTS).alias("products"),
        tx.money(F.coalesce(F.col("total_amount"), F.lit(0))).alias("total"),
        "status")


def order_report(store: Store) -> DataFrame:
    """``order_id, ref, day, full_name, products, total, status`` per order_summary row."""
    return order_report_from(order_plans.order_summary_rows(store))


def order_history_report(store: Store) -> DataFrame:
    """Purchase history text: ``customer_id, order_id, ref, day, products, total, status``."""
    history = order_plans.customer_orders(store)
    return history.select(
        "customer_id", "order_id",
        tx.ref_text("order_id").alias("ref"),
        tx.day_text("order_date").alias("day"),
        tx.or_placeholder("product_list", tx.NO_DETAILS).alias("products"),
        tx.money(F.coalesce(F.col("total_amount"), F.lit(0))).alias("total"),
        "status")


def stock_report(products: DataFrame) -> DataFrame:
    """Stock list: ``product_id, name, price`` (ungrouped), ``stock`` in pieces."""
    return products.select(
        "product_id", "name",
        tx.plain_price("price").alias("price"),
        F.concat(F.col("stock").cast("string"), F.lit(tx.PIECES)).alias("stock"))


def catalog_availability(products: DataFrame) -> DataFrame:
    """Shop catalogue: ``product_id, name, price`` (grouped), ``availability`` label."""
    return products.select(
        "product_id", "name",
        tx.money("price").alias("price"),
        F.when(F.col("stock") > 0, F.lit(tx.IN_STOCK)).otherwise(F.lit(tx.NOT_IN_STOCK)).alias("availability"))


def dashboard_report(store: Store) -> DataFrame:
    """Dashboard text: counts, formatted revenue (NULL as 0) and top product or 'no data'."""
    stats = order_plans.dashboard_stats(store)
    return stats.select(
        "clients_count", "orders_count",
        tx.money(F.coalesce(F.col("total_revenue"), F.lit(0))).alias("revenue"),
        tx.or_placeholder("top_product", tx.NO_DATA).alias("top_product"))


def purchase_confirmations(store: Store, purchase_feed: DataFrame) -> DataFrame:
    """``request_id, order_id, customer_id, display_name, email, message`` for each purchase that checkout accepts.

    Order ids are those that ``plans.intake.checkout`` gives over the same tables and feed. The buyers' names are
    looked up in one join; a buyer without an email keeps the row.
    """
    validated = intake.validate_purchases(purchase_feed, store.customers, store.products)
    numbered = intake.with_new_ids(validated, "order_id", intake.largest(store.order_headers, "order_id"))
    return numbered.where("reason is null").join(customer_profiles(store.customers), "customer_id").select(
        "request_id", "order_id", "customer_id", "display_name", "email", tx.purchase_notice("method").alias("message"))


# The columns in which each report is searched, and what stands between them.
SEARCHED = {
    "customers": (["ref", "full_name", "phone", "email"], ""),
    "orders": (["ref", "day", "full_name", "products", "total", "status"], ""),
    "stock": (["name", "price", "stock"], ""),
    "catalog": (["name", "price", "availability"], "\n"),
}


def search_rows(report: DataFrame, term: str, columns: list[str], sep: str = "") -> DataFrame:
    """Rows of ``report`` whose ``columns`` joined by ``sep`` contain ``term``, ignoring case."""
    return report.where(tx.contains_term(columns, term, sep))


def search_customer_report(customers: DataFrame, term: str = "ЕВА") -> DataFrame:
    return search_rows(customer_report(customers), term, *SEARCHED["customers"])


def search_order_report(store: Store, term: str = "kestral") -> DataFrame:
    return search_rows(order_report(store), term, *SEARCHED["orders"])


def search_stock_report(products: DataFrame, term: str = "%") -> DataFrame:
    return search_rows(stock_report(products), term, *SEARCHED["stock"])


def search_catalog(products: DataFrame, term: str = "в наличии") -> DataFrame:
    return search_rows(catalog_availability(products), term, *SEARCHED["catalog"])


# Reference SQL (DuckDB) for the tests: the same results stated directly.
def _money_sql(x: str) -> str:
    return f"(regexp_replace(regexp_replace(format('{{:,.2f}}', {x}), '0+$', ''), '\\.$', '') || ' ₸')"


def _plain_sql(x: str) -> str:
    return f"(regexp_replace(regexp_replace(format('{{:.2f}}', {x}), '0+$', ''), '\\.$', '') || ' ₸')"


CUSTOMER_LABELS_SQL = "SELECT customer_id, concat_ws(' ', last_name, first_name) AS label FROM customers"

CUSTOMER_PROFILES_SQL = """
SELECT customer_id, concat_ws(' ', first_name, last_name) AS display_name, email,
       CASE WHEN length(first_name) > 0 THEN substring(first_name, 1, 1) END AS initial
FROM customers
"""

CUSTOMER_REPORT_SQL = """
SELECT customer_id, '#' || customer_id AS ref, concat_ws(' ', last_name, first_name) AS full_name, phone, email
FROM customers
"""

ORDER_REPORT_SQL = f"""
SELECT order_id, '#' || order_id AS ref, strftime(order_date, '%Y-%m-%d') AS day,
       concat_ws(' ', last_name, first_name) AS full_name,
       coalesce(nullif(product_list, ''), '-') AS products,
       {_money_sql('coalesce(total_amount, 0)')} AS total, status
FROM ({order_plans.ORDER_SUMMARY_SQL})
"""

ORDER_HISTORY_REPORT_SQL = f"""
SELECT customer_id, order_id, '#' || order_id AS ref, strftime(order_date, '%Y-%m-%d') AS day,
       coalesce(nullif(product_list, ''), 'Нет деталей') AS products,
       {_money_sql('coalesce(total_amount, 0)')} AS total, status
FROM ({order_plans.CUSTOMER_ORDERS_SQL})
"""

STOCK_REPORT_SQL = f"""
SELECT product_id, name, {_plain_sql('price')} AS price, stock::VARCHAR || ' шт.' AS stock FROM products
"""

CATALOG_AVAILABILITY_SQL = f"""
SELECT product_id, name, {_money_sql('price')} AS price,
       CASE WHEN stock > 0 THEN 'В наличии' ELSE 'Нет' END AS availability
FROM products
"""

DASHBOARD_REPORT_SQL = f"""
SELECT clients_count, orders_count, {_money_sql('coalesce(total_revenue, 0)')} AS revenue,
       coalesce(nullif(top_product, ''), 'Нет данных') AS top_product
FROM ({order_plans.DASHBOARD_STATS_SQL})
"""

PURCHASE_CONFIRMATIONS_SQL = f"""
SELECT r.request_id, r.order_id, p.customer_id, c.display_name, c.email,
       '✅ Заказ успешно оплачен через ' || p.method || '!' || chr(10) || 'Статус обновлен на Paid.' AS message
FROM ({intake.CHECKOUT_BATCH_SQL}) r
JOIN ({requests.PARSE_PURCHASE_REQUESTS_SQL}) p ON p.request_id = r.request_id
JOIN ({CUSTOMER_PROFILES_SQL}) c ON c.customer_id = p.customer_id
WHERE r.reason IS NULL
"""

SEARCH_CUSTOMER_REPORT_SQL = f"""
SELECT * FROM ({CUSTOMER_REPORT_SQL})
WHERE contains(lower(concat_ws('', ref, full_name, phone, email)), lower('ЕВА'))
"""

SEARCH_ORDER_REPORT_SQL = f"""
SELECT * FROM ({ORDER_REPORT_SQL})
WHERE contains(lower(concat_ws('', ref, day, full_name, products, total, status)), lower('kestral'))
"""

SEARCH_STOCK_REPORT_SQL = f"""
SELECT * FROM ({STOCK_REPORT_SQL}) WHERE contains(lower(concat_ws('', name, price, stock)), '%')
"""

SEARCH_CATALOG_SQL = f"""
SELECT * FROM ({CATALOG_AVAILABILITY_SQL})
WHERE contains(lower(concat_ws(chr(10), name, price, availability)), lower('в наличии'))
"""
