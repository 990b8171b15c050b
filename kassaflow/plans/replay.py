"""The request log of all four feeds, applied to the store in the order in which the requests arrived.

A request is judged against the store as it stood at that moment: a customer who signed up a minute earlier may buy,
a product deleted a minute earlier may not be bought. The requests aren't replayed one by one. Sign-ups and new
products don't depend on anything else, so they get their ids first. Ids are never reused, so a product has one
birth, and of the first delete request and the first otherwise valid purchase after it, the earlier one decides
whether the product is deleted or in use for good. These are grouped minima, and all requests are then judged by joins.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassaflow.operators.sequence import materialize
from kassaflow.plans import intake
from kassaflow.sources import requests as rq
from kassaflow.sources.store import CUSTOMERS, PRODUCTS, Store

# Requests that arrive at the same time take effect in this order.
FEED_ORDER = ("signup", "product", "delete", "purchase")
_ARRIVAL = ("received_at", "request_id")


def _moment(feed: str) -> Column:
    """A request's place in the log; moments compare in log order."""
    return F.struct("received_at", F.lit(FEED_ORDER.index(feed)).alias("feed"), "request_id")


@dataclass(frozen=True)
class ReplayResult:
    """``outcomes``: ``feed, request_id, entity_id, outcome`` for each request; ``rejected``: those without effect,
    with arrival time and reason; ``store``: the five tables after the last request."""

    outcomes: DataFrame
    rejected: DataFrame
    store: Store


def _known(existing: DataFrame, added: DataFrame, key: str, feed: str) -> DataFrame:
    """``key, born`` of rows that exist at some moment; ``born`` is NULL for those in the table from the start."""
    new = added.select(key, _moment(feed).alias("born"))
    return existing.select(key).withColumn("born", F.lit(None).cast(new.schema["born"].dataType)).union(new)


def _product_fates(items: DataFrame, deletes: DataFrame, purchases: DataFrame, order_details: DataFrame) -> DataFrame:
    """``product_id, deleted_at`` of the products that a delete request removes."""
    asked = (deletes.where("product_id is not null").select("product_id", F.col("moment").alias("asked_at"))
             .join(items, "product_id").where("born is null or asked_at > born")
             .groupBy("product_id").agg(F.min("asked_at").alias("asked_at"), F.first("born").alias("born")))
    asked = materialize(asked, "delete_requests")
    used = materialize(order_details.select("product_id").join(asked, "product_id", "left_semi").distinct(), "used_products")
    bought = (purchases.where("reason is null").select("product_id", F.col("moment").alias("bought_at"))
              .join(asked.select("product_id", "born"), "product_id").where("born is null or bought_at > born")
              .groupBy("product_id").agg(F.min("bought_at").alias("bought_at")))
    return (asked.join(used, "product_id", "left_anti").join(bought, "product_id", "left")
            .where("bought_at is null or asked_at < bought_at")
            .select("product_id", F.col("asked_at").alias("deleted_at")))


def replay_request_log(store: Store, signup_feed: DataFrame, product_feed: DataFrame, delete_feed: DataFrame,
                       purchase_feed: DataFrame) -> ReplayResult:
    """Apply all requests in order of ``received_at``; ties go by ``FEED_ORDER``, then by request id.

    Requests are decoded and checked as in the batch jobs (``plans/intake.py``). New ids follow the table's largest
    id at the start, by place in the log among the feed's accepted requests. Existing rows that no request touches
    stay as they are.
    """
    signups = intake.with_new_ids(rq.decode_signups(signup_feed), "customer_id",
                                  intake.largest(store.customers, "customer_id"), _ARRIVAL)
    new_items = intake.with_new_ids(rq.decode_products(product_feed), "product_id",
                                    intake.largest(store.products, "product_id"), _ARRIVAL)
    people = materialize(_known(store.customers, signups.where("reason is null"), "customer_id", "signup"), "people")
    items = materialize(_known(store.products, new_items.where("reason is null"), "product_id", "product"), "items")

    purchases = rq.decode_purchases(purchase_feed).withColumn("moment", _moment("purchase"))
    absent = ~F.coalesce(F.col("person") & (F.col("born").isNull() | (F.col("born") < F.col("moment"))), F.lit(False))
    purchases = materialize(
        purchases.join(people.withColumn("person", F.lit(True)), "customer_id", "left")
        .withColumn("reason", intake.purchase_reason(absent, F.lit(False))).drop("person", "born"), "purchases")
    deletes = materialize(rq.decode_deletes(delete_feed).withColumn("moment", _moment("delete")), "deletes")

    deleted = materialize(_product_fates(items, deletes, purchases, store.order_details), "deleted_products")
    fates = materialize(items.join(deleted, "product_id", "left").withColumn("item", F.lit(True)), "product_fates")
    born = F.coalesce(F.col("item") & (F.col("born").isNull() | (F.col("born") < F.col("moment"))), F.lit(False))
    gone = F.coalesce(F.col("deleted_at") < F.col("moment"), F.lit(False))

    purchases = purchases.join(fates, "product_id", "left").withColumn(
        "reason", intake.purchase_reason(F.lit(False), ~born | gone)).drop("item", "born", "deleted_at", "moment")
    purchases = intake.with_new_ids(purchases, "order_id", intake.largest(store.order_headers, "order_id"), _ARRIVAL)
    deletes = deletes.join(fates, "product_id", "left").withColumn(
        "outcome", F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(~born | gone, F.lit("not_found"))
        .when(F.col("deleted_at") == F.col("moment"), F.lit("deleted"))
        .otherwise(F.lit("in_use")))

    def outcomes(feed: str, rows: DataFrame, key: str, outcome: Column) -> DataFrame:
        return rows.select(F.lit(feed).alias("feed"), "request_id", "received_at", F.col(key).alias("entity_id"),
                           outcome.alias("outcome"))

    created = F.coalesce("reason", F.lit("created"))
    all_outcomes = materialize(reduce(DataFrame.union, [
        outcomes("signup", signups, "customer_id", created), outcomes("product", new_items, "product_id", created),
        outcomes("delete", deletes, "product_id", F.col("outcome")), outcomes("purchase", purchases, "order_id", created)]),
        "outcomes")

    new_people = signups.where("reason is null").withColumn("created_at", F.col("received_at")).select(CUSTOMERS.fieldNames())
    accepted = purchases.where("reason is null")
    after = intake.with_purchases(store, intake.open_orders(accepted), intake.add_order_lines(accepted),
                                  intake.record_payments(accepted)).replace(
        customers=store.customers.unionByName(new_people, allowMissingColumns=True),
        products=store.products.unionByName(new_items.where("reason is null").select(PRODUCTS.fieldNames()),
                                            allowMissingColumns=True).join(deleted, "product_id", "left_anti"))
    return ReplayResult(
        all_outcomes.drop("received_at"),
        all_outcomes.where("outcome not in ('created', 'deleted')").select(
            "feed", "request_id", "received_at", F.col("outcome").alias("reason")), after)
