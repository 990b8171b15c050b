"""Invariants of the write jobs: counts add up, amounts agree, reruns and repartitioning change nothing."""

from pyspark.sql import functions as F

from kassaflow.operators.sequence import assign_ids
from kassaflow.plans import intake, maintenance
from kassaflow.sources.store import load, load_store
from tests.compare import data_dir


def test_checkout_accounts_for_every_request_with_equal_amounts(spark):
    folder = data_dir("odd")
    store = load_store(spark, folder)
    feed = load(spark, folder, "purchase_requests")
    result = intake.checkout(store, feed)
    receipts = result.receipts
    distinct = feed.select("request_id").distinct().count()
    accepted = receipts.where(F.col("reason").isNull()).count()
    assert receipts.count() == distinct
    assert accepted + result.rejected.count() == distinct
    assert result.new_orders.count() == result.new_lines.count() == result.new_payments.count() == accepted
    joined = (result.new_orders.join(result.new_lines, "order_id").join(result.new_payments, "order_id")
              .where((F.col("total_amount") != F.col("line_total")) | (F.col("line_total") != F.col("amount"))
                     | (F.col("unit_price") != F.col("amount")) | (F.col("quantity") != 1)))
    assert joined.count() == 0
    base_max = store.order_headers.agg(F.max("order_id")).first()[0]
    ids = sorted(r.order_id for r in result.new_orders.collect())
    assert ids == list(range(base_max + 1, base_max + 1 + accepted))


def test_payment_rule_is_idempotent(spark):
    store = load_store(spark, data_dir("odd"))
    _, once = maintenance.mark_orders_paid(store.order_headers, store.payments)
    again, _ = maintenance.mark_orders_paid(once, store.payments)
    assert again.where(~F.col("old_status").eqNullSafe(F.col("new_status"))).count() == 0


def test_repartitioning_changes_no_id(spark):
    feed = load(spark, data_dir("odd"), "signup_requests").select("request_id").distinct()
    a = assign_ids(feed.repartition(1), [F.col("request_id")], 10, "new_id")
    b = assign_ids(feed.repartition(13, "request_id"), [F.col("request_id")], 10, "new_id")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_intake_outcomes_cover_every_request(spark):
    folder = data_dir("odd")
    for job, table, feed_name in ((intake.add_customers, "customers", "signup_requests"),
                                  (intake.add_products, "products", "product_requests")):
        feed = load(spark, folder, feed_name)
        result = job(load(spark, folder, table), feed)
        distinct = feed.select("request_id").distinct().count()
        accepted = result.outcomes.where(F.col("reason").isNull()).count()
        assert result.outcomes.count() == distinct
        assert accepted + result.rejected.count() == distinct
        assert result.table.count() == load(spark, folder, table).count() + accepted
