"""The request log against a replay of one request after the other in plain Python."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kassaflow import jobs
from kassaflow.plans.replay import FEED_ORDER, replay_request_log
from kassaflow.sources import requests as rq
from kassaflow.sources.store import DELETE_FEED, REQUEST_FEED, load, load_store
from tests.compare import data_dir
from tests.fixture_store import store as small_store
from tests.fixture_store import ts


def replay_row_by_row(store, feeds):
    """``(feed, request_id) -> (entity_id, outcome)`` and the ids in each table afterwards."""
    decoders = dict(zip(FEED_ORDER, (rq.decode_signups, rq.decode_products, rq.decode_deletes, rq.decode_purchases)))
    log = sorted(((r.received_at, number, r.request_id, r.asDict()) for number, feed in enumerate(FEED_ORDER)
                  for r in decoders[feed](feeds[feed]).collect()), key=lambda e: e[:3])
    ids = {key: [r[0] for r in getattr(store, table).select(key).collect()] for table, key in
           (("customers", "customer_id"), ("products", "product_id"), ("order_headers", "order_id"))}
    people, items, orders = set(ids["customer_id"]), set(ids["product_id"]), set(ids["order_id"])
    following = {key: max(found, default=0) for key, found in ids.items()}
    used = {r[0] for r in store.order_details.select("product_id").distinct().collect()}
    outcomes = {}

    def create(key, known):
        following[key] += 1
        known.add(following[key])
        return following[key], "created"

    for _, number, request, r in log:
        feed = FEED_ORDER[number]
        if feed == "delete":
            product = r["product_id"]
            outcome = r["reason"] or ("not_found" if product not in items else "in_use" if product in used else "deleted")
            if outcome == "deleted":
                items.discard(product)
            outcomes[feed, request] = product, outcome
            continue
        reason = r["reason"]
        if feed == "purchase" and not reason:
            method = r["method"]
            reason = ("missing_method" if not method else "bad_method" if method.lower() not in ("kaspi", "card", "cash")
                      else "bad_price" if r["price"] is None else "unknown_customer" if r["customer_id"] not in people
                      else "unknown_product" if r["product_id"] not in items else None)
            if not reason:
                used.add(r["product_id"])
        outcomes[feed, request] = (None, reason) if reason else create(*{
            "signup": ("customer_id", people), "product": ("product_id", items), "purchase": ("order_id", orders)}[feed])
    return outcomes, people, items, orders


def compare(store, feeds):
    got = replay_request_log(store, *[feeds[feed] for feed in FEED_ORDER])
    want, people, items, orders = replay_row_by_row(store, feeds)
    rows = got.outcomes.collect()
    assert len(rows) == len(want)
    assert {(r.feed, r.request_id): (r.entity_id, r.outcome) for r in rows} == want
    assert {r[0] for r in got.store.customers.select("customer_id").collect()} == people
    assert {r[0] for r in got.store.products.select("product_id").collect()} == items
    assert {r[0] for r in got.store.order_headers.select("order_id").collect()} == orders
    return want


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_equals_a_replay_row_by_row(spark, sf):
    folder = data_dir(sf)
    compare(load_store(spark, folder), {feed: load(spark, folder, f"{feed}_requests") for feed in FEED_ORDER})


def test_each_request_sees_the_store_of_its_moment(spark):
    """Made-up requests: products and customers that appear and vanish while they are asked for."""
    day = ts("2024-03-01")

    def feed(schema, *rows):
        return spark.createDataFrame([(i, ts(f"2024-03-01T{hour:02d}:00"), *rest) for i, hour, *rest in rows], schema)

    def purchase(i, hour, customer, product):
        return i, hour, day, f'{{"customerId": {customer}, "productId": {product}, "price": 1, "method": "Cash"}}'

    feeds = {
        "signup": feed(REQUEST_FEED, (2, 5, day, '{"firstName": "Late"}'), (9, 3, day, '{"firstName": "Early"}'),
                       (1, 4, day, '{"firstName": ""}')),
        "product": feed(REQUEST_FEED, (1, 5, day, '{"name": "New"}'), (2, 5, day, '{"name": "Newer"}')),
        "delete": feed(DELETE_FEED, (1, 4, "15"), (2, 6, "15"), (3, 7, "15"), (4, 6, "16"), (5, 8, "16"), (6, 1, "13"),
                       (7, 1, "13"), (8, 2, "14"), (9, 2, "10"), (10, 9, "x"), (10, 9, "x")),
        "purchase": feed(REQUEST_FEED, purchase(1, 4, 4, 15), purchase(2, 5, 4, 16), purchase(3, 6, 5, 15),
                         purchase(4, 7, 5, 16), purchase(5, 2, 4, 14), purchase(6, 2, 1, 14), purchase(7, 1, 1, 14),
                         purchase(8, 5, 5, 10)),
    }
    want = compare(small_store(spark), feeds)
    assert {want["delete", i][1] for i in (1, 2, 3)} == {"not_found", "deleted"}
    assert want["delete", 4][1] == "in_use" and want["delete", 8][1] == "in_use"
    assert want["signup", 9] == (4, "created") and want["purchase", 8][1] == "created"


def test_job_writes_a_store_that_can_be_read_again(spark, scratch):
    folder, out = data_dir("odd"), os.path.join(scratch, "after")
    outcomes = jobs.replay_request_log(spark, folder, out)
    before, after = load_store(spark, folder), load_store(spark, out)
    count = Counter((r.feed, r.outcome) for r in outcomes.collect())
    assert after.customers.count() == before.customers.count() + count["signup", "created"]
    assert after.payments.count() == before.payments.count() + count["purchase", "created"]
    assert after.order_details.exceptAll(before.order_details).count() == count["purchase", "created"]
    kept = before.customers.join(after.customers, before.customers.columns, "left_anti")
    assert kept.where(F.concat_ws("", *[F.col(c).isNull().cast("int") for c in kept.columns]) == "000000").count() == 0
    rejected = spark.read.parquet(os.path.join(out, "rejected"))
    assert rejected.where("reason is null").count() == 0
    assert rejected.count() == outcomes.count() - sum(n for (_, o), n in count.items() if o in ("created", "deleted"))
