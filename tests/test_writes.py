"""Write jobs: outputs land in new folders, keep types and NULLs, and their counts add up."""

import json
import os
import threading

import pytest
from pyspark.sql import functions as F

from kassaflow import jobs
from kassaflow.plans import orders
from kassaflow.sources.sinks import run_together
from kassaflow.sources.store import load, load_store
from tests.compare import data_dir


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_snapshot_round_trip_keeps_rows_and_types(spark, scratch):
    folder = data_dir("odd")
    out = os.path.join(scratch, "snap")
    counts = {r.table_name: r.row_count for r in jobs.snapshot_tables(spark, folder, out).collect()}
    for name in ("customers", "products", "order_headers", "order_details", "payments"):
        original = load(spark, folder, name)
        copy = spark.read.parquet(os.path.join(out, name))
        assert copy.schema == original.schema
        assert counts[name] == original.count()
        assert multiset(copy) == multiset(original)


def test_json_export_round_trip(spark, scratch):
    folder = data_dir("odd")
    out = os.path.join(scratch, "export")
    exported = jobs.order_summary_export(spark, folder, out)
    schema = orders.order_summary(load_store(spark, folder)).schema
    back = spark.read.schema(schema).json(out)
    assert multiset(back) == multiset(exported)
    first = next(f for f in sorted(os.listdir(out)) if f.endswith(".json"))
    with open(os.path.join(out, first), encoding="utf-8") as fh:
        record = json.loads(fh.readline())
    assert set(record) == set(schema.fieldNames())


def test_add_customers_appends_and_keeps_old_rows(spark, scratch):
    folder = data_dir("odd")
    out = os.path.join(scratch, "signup")
    outcomes = jobs.add_customers(spark, folder, out)
    old = load(spark, folder, "customers")
    new = spark.read.parquet(os.path.join(out, "customers"))
    accepted = outcomes.where(F.col("reason").isNull()).count()
    rejected = spark.read.parquet(os.path.join(out, "rejected")).count()
    requests = load(spark, folder, "signup_requests").select("request_id").distinct().count()
    assert accepted + rejected == requests == outcomes.count()
    assert new.count() == old.count() + accepted
    assert new.exceptAll(old).count() == accepted and old.exceptAll(new).count() == 0
    again = jobs.add_customers(spark, folder, os.path.join(scratch, "again"))
    assert multiset(again) == multiset(outcomes)


def test_checkout_batch_writes_one_of_each_per_accepted_request(spark, scratch):
    folder = data_dir("sf0.001")
    out = os.path.join(scratch, "checkout")
    receipts = jobs.checkout_batch(spark, folder, out)
    accepted = receipts.where(F.col("reason").isNull())
    n = accepted.count()
    store = load_store(spark, folder)
    for name, base in (("order_headers", store.order_headers), ("order_details", store.order_details),
                       ("payments", store.payments)):
        assert spark.read.parquet(os.path.join(out, name)).count() == base.count() + n
    assert accepted.select("order_id").distinct().count() == n


def test_recompute_and_mark_paid_are_idempotent(spark, scratch):
    folder = data_dir("sf0.001")
    out = os.path.join(scratch, "fix")
    jobs.recompute_order_totals(spark, folder, output=out)
    jobs.mark_orders_paid(spark, folder, output=os.path.join(scratch, "paid"))
    os.makedirs(os.path.join(scratch, "second"))
    for name in ("customers", "products", "order_details", "payments", "signup_requests",
                 "product_requests", "purchase_requests", "delete_requests"):
        os.symlink(os.path.join(folder, f"{name}.parquet"), os.path.join(scratch, "second", f"{name}.parquet"))
    os.symlink(os.path.join(out, "order_headers"), os.path.join(scratch, "second", "order_headers.parquet"))
    again = jobs.recompute_order_totals(spark, os.path.join(scratch, "second"), output=os.path.join(scratch, "fix2"))
    assert again.where(~F.col("old_total").eqNullSafe(F.col("new_total"))).count() == 0


def test_append_only_outputs_hold_just_the_new_rows(spark, scratch):
    folder = data_dir("sf0.001")
    out = os.path.join(scratch, "append")
    receipts = jobs.checkout_batch(spark, folder, out, full_copy=False)
    accepted = receipts.where(F.col("reason").isNull()).count()
    for name in ("order_headers", "order_details", "payments"):
        assert not os.path.exists(os.path.join(out, name))
        assert spark.read.parquet(os.path.join(out, f"{name}_added")).count() == accepted
    signups = jobs.add_customers(spark, folder, os.path.join(scratch, "signup"), full_copy=False)
    added = spark.read.parquet(os.path.join(scratch, "signup", "customers_added"))
    assert added.count() == signups.where(F.col("reason").isNull()).count()
    assert added.columns == load(spark, folder, "customers").columns


def test_write_jobs_keep_columns_the_schema_does_not_know(spark, scratch):
    folder = data_dir("sf0.001")
    source = os.path.join(scratch, "wide")
    for name in ("customers", "products", "order_headers", "order_details", "payments", "purchase_requests"):
        table = load(spark, folder, name)
        if name != "purchase_requests":
            table = table.withColumn("note", F.lit(name))
        table.write.parquet(f"{source}/{name}.parquet")
    out = os.path.join(scratch, "out")
    jobs.checkout_batch(spark, source, out)
    for name in ("order_headers", "order_details", "payments"):
        written = spark.read.parquet(os.path.join(out, name))
        assert written.where(F.col("note") == name).count() == load(spark, folder, name).count()
    unused = jobs.unused_products(spark, source)
    assert "note" in unused.columns and unused.where("note is null").count() == 0


def test_steps_run_together(spark):
    both = threading.Barrier(2, timeout=60)  # passes only while two steps are under way

    def step(n):
        both.wait()
        return spark.range(n).count()

    assert run_together(spark, lambda: step(2), lambda: step(3)) == [2, 3]
    with pytest.raises(ZeroDivisionError):
        run_together(spark, lambda: 1 / 0, lambda: spark.range(1).count())
