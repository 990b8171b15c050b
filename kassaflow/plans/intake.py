"""Bulk write jobs: sign-ups, catalogue loads, product deletes and checkout.

The store changes one row per HTTP request; these jobs take a whole table of
requests at once. Parquet tables are immutable, so each job returns new
DataFrames (old rows unchanged plus appended ones), and the job entry points write
them to new folders. New ids continue each table's sequence: the largest existing
id plus the request's rank by ``request_id`` among accepted requests, so a rerun on
the same input gives the same ids.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassaflow.functions.keys import ACCEPTED_METHODS, method_key
from kassaflow.operators.sequence import assign_ids, materialize
from kassaflow.sources import requests as rq
from kassaflow.sources.store import CUSTOMERS, ORDER_DETAILS, ORDER_HEADERS, PAYMENTS, PRODUCTS, Store


def largest(df: DataFrame, key: str):
    """Largest ``key`` in ``df`` (0 when empty) as a scalar subquery column."""
    return df.agg(F.coalesce(F.max(key), F.lit(0)).cast("bigint")).scalar()


def with_new_ids(decoded: DataFrame, key: str, base, order: tuple[str, ...] = ("request_id",)) -> DataFrame:
    """Accepted rows numbered after ``base`` in ``order`` (by request id); rejected rows get a NULL ``key``.

    The decoded requests are written out first: they feed several outputs
    (outcomes, rejections, appended rows) and are decoded only once.
    """
    decoded = materialize(decoded, "requests")
    accepted = decoded.where(F.col("reason").isNull())
    numbered = assign_ids(accepted, [F.col(c).asc() for c in order], base, key)
    rejected = decoded.where(F.col("reason").isNotNull()).withColumn(key, F.lit(None).cast("bigint"))
    return numbered.unionByName(rejected)


@dataclass(frozen=True)
class IntakeResult:
    """``outcomes``: one row per distinct request; ``table``: the table after the job;
    ``added``: the rows the job appended (empty for deletes)."""

    outcomes: DataFrame
    table: DataFrame
    rejected: DataFrame
    added: DataFrame | None = None


def add_customers(customers: DataFrame, signup_feed: DataFrame) -> IntakeResult:
    """Append accepted sign-ups with new ids; ``created_at`` is the request's arrival time.

    No duplicate check: an email already present is inserted again.
    """
    decoded = rq.decode_signups(signup_feed)
    rows = with_new_ids(decoded, "customer_id", largest(customers, "customer_id"))
    added = rows.where(F.col("reason").isNull()).select(
        "customer_id", "first_name", "last_name", "email", "phone",
        F.col("received_at").alias("created_at"))
    added = added.select([f.name for f in CUSTOMERS.fields])
    table = customers.unionByName(added, allowMissingColumns=True)
    return IntakeResult(rows.select("request_id", "customer_id", "reason"), table,
                        rows.where(F.col("reason").isNotNull()).drop("customer_id"), added)


def add_products(products: DataFrame, product_feed: DataFrame) -> IntakeResult:
    """Append accepted product requests with new ids; no range or duplicate-name check."""
    decoded = rq.decode_products(product_feed)
    rows = with_new_ids(decoded, "product_id", largest(products, "product_id"))
    added = rows.where(F.col("reason").isNull()).select("product_id", "name", "price", "stock")
    added = added.select([f.name for f in PRODUCTS.fields])
    table = products.unionByName(added, allowMissingColumns=True)
    return IntakeResult(rows.select("request_id", "product_id", "reason"), table,
                        rows.where(F.col("reason").isNotNull()).drop("product_id"), added)


def delete_products(products: DataFrame, order_details: DataFrame, delete_feed: DataFrame) -> IntakeResult:
    """Remove requested products that no order line uses; report an outcome per request.

    Outcome, first that applies: 'bad_id', 'not_found', 'in_use', 'deleted'; judged
    against the tables before the job, so repeated requests agree. Only the
    requested ids are looked up in the (large) line table.
    """
    decoded = rq.decode_deletes(delete_feed)
    requested = decoded.where(F.col("product_id").isNotNull()).select("product_id").distinct()
    known = requested.join(products.select("product_id"), "product_id", "left_semi")
    used = order_details.select("product_id").join(known, "product_id", "left_semi").distinct()
    flags = (known.withColumn("__known", F.lit(True))
             .join(used.withColumn("__used", F.lit(True)), "product_id", "left"))
    judged = decoded.join(flags, "product_id", "left")
    outcome = (F.when(F.col("reason").isNotNull(), F.lit("bad_id"))
                .when(F.col("__known").isNull(), F.lit("not_found"))
                .when(F.col("__used").isNotNull(), F.lit("in_use"))
                .otherwise(F.lit("deleted")))
    # One small row per request, used twice: written once so the line table is read once.
    outcomes = materialize(judged.select("request_id", "product_id", outcome.alias("outcome")), "outcomes")
    deleted = outcomes.where(F.col("outcome") == "deleted").select("product_id").distinct()
    table = products.join(deleted, "product_id", "left_anti")
    return IntakeResult(outcomes, table, outcomes.where(F.col("outcome") == "bad_id"))


CHECKOUT_CHECKS = ("bad_json", "bad_number", "missing_method", "bad_method", "bad_price",
                   "unknown_customer", "unknown_product")


def validate_purchases(purchase_feed: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Decoded purchases with ``reason``: the first failing check of ``CHECKOUT_CHECKS`` or NULL.

    The method must be non-empty and lower-case to kaspi, card or cash; it is not
    trimmed and is passed on with its original spelling. Customer and product ids
    must exist. Existence is tested with joins against the key columns only.
    """
    decoded = rq.decode_purchases(purchase_feed)
    return validate_decoded_purchases(decoded, customers, products)


def purchase_reason(unknown_customer: Column, unknown_product: Column) -> Column:
    """The first failing check of ``CHECKOUT_CHECKS`` for decoded purchases, or NULL."""
    method = F.col("method")
    return (F.when(F.col("reason").isNotNull(), F.col("reason"))
             .when(method.isNull() | (method == ""), F.lit("missing_method"))
             .when(~method_key(method).isin(*ACCEPTED_METHODS), F.lit("bad_method"))
             .when(F.col("price").isNull(), F.lit("bad_price"))
             .when(unknown_customer, F.lit("unknown_customer"))
             .when(unknown_product, F.lit("unknown_product")))


def validate_decoded_purchases(decoded: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    people = customers.select("customer_id").withColumn("__customer", F.lit(True))
    items = products.select("product_id").withColumn("__product", F.lit(True))
    checked = decoded.join(people, "customer_id", "left").join(items, "product_id", "left")
    reason = purchase_reason(F.col("__customer").isNull(), F.col("__product").isNull())
    return checked.withColumn("reason", reason).drop("__customer", "__product")


@dataclass(frozen=True)
class CheckoutResult:
    """Receipts per request, the appended rows, and the three tables after checkout."""

    receipts: DataFrame
    new_orders: DataFrame
    new_lines: DataFrame
    new_payments: DataFrame
    store: Store
    rejected: DataFrame


def open_orders(purchases: DataFrame) -> DataFrame:
    """Orders for purchases that already carry their ``order_id``.

    One order per purchase: the buyer, ``order_date`` = arrival time, and status
    'Paid' with total = the sent price, which is what the payment step and the
    total recomputation leave behind for a one-line order.
    """
    return purchases.select(
        "order_id", "customer_id", F.col("received_at").alias("order_date"),
        F.lit("Paid").alias("status"), F.col("price").alias("total_amount"))


def add_order_lines(purchases: DataFrame) -> DataFrame:
    """One line per purchase: quantity 1 at the sent price (checkout never rechecks it)."""
    return purchases.select(
        "order_id", "product_id", F.lit(1).alias("quantity"),
        F.col("price").alias("unit_price"), (F.lit(1) * F.col("price")).cast("decimal(18,2)").alias("line_total"))


def record_payments(purchases: DataFrame) -> DataFrame:
    """One payment per purchase for the sent price, with the method exactly as sent."""
    return purchases.select("order_id", F.col("price").alias("amount"), "method")


def checkout_rows(validated: DataFrame, base_order_id) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame, DataFrame]:
    """Receipts, the new order, line and payment rows, and the rejected requests.

    Accepted purchases are numbered once; orders, lines and payments are all derived
    from those same numbered rows. Stock is neither checked nor changed, and
    identical bodies under different request ids make separate orders.
    """
    numbered = with_new_ids(validated, "order_id", base_order_id)
    accepted = numbered.where(F.col("reason").isNull())
    receipts = numbered.select("request_id", "order_id", "reason")
    rejected = numbered.where(F.col("reason").isNotNull()).drop("order_id")
    return receipts, open_orders(accepted), add_order_lines(accepted), record_payments(accepted), rejected


def _typed(df: DataFrame, schema) -> DataFrame:
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def with_purchases(store: Store, orders: DataFrame, lines: DataFrame, payments: DataFrame) -> Store:
    """``store`` with the new rows appended to its order, line and payment tables."""
    return store.replace(
        order_headers=store.order_headers.unionByName(_typed(orders, ORDER_HEADERS), allowMissingColumns=True),
        order_details=store.order_details.unionByName(_typed(lines, ORDER_DETAILS), allowMissingColumns=True),
        payments=store.payments.unionByName(_typed(payments, PAYMENTS), allowMissingColumns=True))


def checkout(store: Store, purchase_feed: DataFrame) -> CheckoutResult:
    """Turn a batch of purchase requests into orders, lines and payments."""
    validated = validate_purchases(purchase_feed, store.customers, store.products)
    receipts, orders, lines, payments, rejected = checkout_rows(validated, largest(store.order_headers, "order_id"))
    after = with_purchases(store, orders, lines, payments)
    orders, lines, payments = _typed(orders, ORDER_HEADERS), _typed(lines, ORDER_DETAILS), _typed(payments, PAYMENTS)
    return CheckoutResult(receipts, orders, lines, payments, after, rejected)


# Reference SQL (DuckDB) for the tests: request outcomes stated directly.
def _numbered_sql(parsed: str, key: str, table: str) -> str:
    return f"""
SELECT request_id,
       CASE WHEN reason IS NULL THEN
         (SELECT coalesce(max({key}), 0) FROM {table})
         + row_number() OVER (PARTITION BY reason IS NULL ORDER BY request_id) END AS {key},
       reason
FROM ({parsed})
"""


ADD_CUSTOMERS_SQL = _numbered_sql(rq.PARSE_SIGNUP_REQUESTS_SQL, "customer_id", "customers")

ADD_PRODUCTS_SQL = _numbered_sql(rq.PARSE_PRODUCT_REQUESTS_SQL, "product_id", "products")

DELETE_PRODUCTS_SQL = f"""
SELECT request_id, product_id,
       CASE WHEN reason IS NOT NULL THEN 'bad_id'
            WHEN product_id NOT IN (SELECT product_id FROM products) THEN 'not_found'
            WHEN product_id IN (SELECT product_id FROM order_details WHERE product_id IS NOT NULL) THEN 'in_use'
            ELSE 'deleted' END AS outcome
FROM ({rq.PARSE_DELETE_REQUESTS_SQL})
"""

_VALIDATED_PURCHASES_SQL = f"""
SELECT request_id,
       CASE WHEN reason IS NOT NULL THEN reason
            WHEN method IS NULL OR method = '' THEN 'missing_method'
            WHEN lower(method) NOT IN ('kaspi', 'card', 'cash') THEN 'bad_method'
            WHEN price IS NULL THEN 'bad_price'
            WHEN customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customers) THEN 'unknown_customer'
            WHEN product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product'
       END AS reason
FROM ({rq.PARSE_PURCHASE_REQUESTS_SQL})
"""

CHECKOUT_BATCH_SQL = f"""
SELECT request_id, order_id, reason FROM ({_numbered_sql(_VALIDATED_PURCHASES_SQL, "order_id", "order_headers")})
"""
