"""Differences between two states of the store, and the nightly run as a whole."""

import os
from collections import Counter

from kassaflow import jobs
from kassaflow.plans import listings, orders
from kassaflow.plans.changes import store_changes
from kassaflow.sources.store import load_store
from tests.compare import data_dir
from tests.fixture_store import store


def test_changes_of_repeated_rows_and_gaps(spark):
    old = store(spark)
    line = old.order_details.limit(1)
    new = old.replace(order_details=old.order_details.union(line).union(line),
                      customers=old.customers.withColumn("last_name", old.customers["first_name"]))
    found = store_changes(old, new)
    got = {(r.table_name, r.id): (r.removed, r.added) for r in found.summary.collect()}
    assert got == {("customers", i): (1, 1) for i in (1, 2, 3)} | {("order_details", line.first().order_id): (0, 2)}
    assert found.added["order_details"].collect() == line.collect() * 2
    assert found.removed["order_details"].count() == 0
    back = {(r.table_name, r.id): (r.added, r.removed) for r in store_changes(new, old).summary.collect()}
    assert back == got
    assert store_changes(old, old).summary.count() == 0


def test_nightly_run_publishes_what_it_leaves(spark, scratch):
    first, again = (os.path.join(scratch, name) for name in ("first", "again"))
    states = {r.state: r for r in jobs.nightly_store_run(spark, data_dir("odd"), first).collect()}
    assert list(sorted(states)) == ["merged", "replayed", "start"]
    start = orders.dashboard_refresh(load_store(spark, data_dir("odd"))).first()
    assert states["start"][1:] == tuple(start)
    assert states["merged"].clients_count < states["replayed"].clients_count > states["start"].clients_count
    assert states["merged"][2:] == states["replayed"][2:]

    left = load_store(spark, f"{first}/store")
    assert Counter(spark.read.parquet(f"{first}/lists/customers_newest_first").collect()) == Counter(
        listings.customers_newest_first(left.customers).collect())
    jobs.nightly_store_run(spark, data_dir("odd"), again)
    assert jobs.store_changes(spark, f"{first}/store", f"{again}/store").count() == 0
