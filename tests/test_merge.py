"""Merged customer records against a plain Python merge, and a second merge that must change nothing."""

import os
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from kassaflow import jobs
from kassaflow.plans.identity import customer_identity_clusters, merge_duplicate_customers
from kassaflow.sources.store import CUSTOMERS, ORDER_HEADERS, load
from tests.compare import data_dir
from tests.fixture_store import ts


def merge_plainly(people, orders, cluster_of):
    groups = defaultdict(list)
    for p in people:
        groups[cluster_of[p.customer_id]].append(p)
    bought = Counter(cluster_of.get(o.customer_id) for o in orders)
    merged = set()
    for cluster, records in groups.items():
        records.sort(key=lambda p: (p.created_at or datetime.min, p.customer_id), reverse=True)

        def newest(field):
            return next((p for p in records if p[field]), records[0])

        merged.add((cluster, newest("first_name").first_name, newest("first_name").last_name, newest("email").email,
                    newest("phone").phone, min((p.created_at for p in records if p.created_at), default=None),
                    len(records), bought[cluster]))
    return merged


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_equals_a_plain_merge(spark, sf):
    people, orders = load(spark, data_dir(sf), "customers"), load(spark, data_dir(sf), "order_headers")
    cluster_of = {r.customer_id: r.cluster_id for r in customer_identity_clusters(people).collect()}
    got = merge_duplicate_customers(people, orders)
    rows = [tuple(r) for r in got.merged.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == merge_plainly(people.collect(), orders.collect(), cluster_of)
    assert {tuple(r) for r in got.replaced.collect()} == {(a, b) for a, b in cluster_of.items() if a != b}
    moved = Counter((cluster_of.get(o[1], o[1]), o[0], *o[2:]) for o in orders.collect())
    assert moved == Counter((o[1], o[0], *o[2:]) for o in got.order_headers.collect())


def test_fields_come_from_the_newest_record_that_has_them(spark):
    rows = [(4, "Old", "Name", "a@x.kz", "", ts("2024-01-01")), (5, None, "Ignored", " A@x.kz", "87010000001", ts("2024-02-01")),
            (6, "", "Too", "a@X.kz", None, None), (7, "", None, None, None, None)]
    people = spark.createDataFrame(rows, CUSTOMERS).selectExpr("*", "customer_id * 10 as loyalty_points")
    orders = spark.createDataFrame([(1, 6, None, None, None), (2, 99, None, None, None), (3, None, None, None, None)], ORDER_HEADERS)
    got = merge_duplicate_customers(people, orders)
    assert {tuple(r) for r in got.customers.collect()} == {
        (4, "Old", "Name", " A@x.kz", "87010000001", ts("2024-01-01"), 50), (7, "", None, None, None, None, 70)}
    assert {(r.order_id, r.customer_id) for r in got.order_headers.collect()} == {(1, 4), (2, 99), (3, None)}


def test_a_second_merge_changes_nothing(spark, scratch):
    first, second = os.path.join(scratch, "first"), os.path.join(scratch, "second")
    merged = jobs.merge_duplicate_customers(spark, data_dir("odd"), first)
    assert merged.where("records > 1").count() > 0
    jobs.merge_duplicate_customers(spark, first, second)
    for table in ("customers", "order_headers"):
        before, after = load(spark, first, table), load(spark, second, table)
        assert before.schema == after.schema
        assert Counter(before.collect()) == Counter(after.collect())
    assert spark.read.parquet(os.path.join(second, "replaced")).count() == 0
