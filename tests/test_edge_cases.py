"""Queries on a small store with orphan keys, NULLs, ties and odd spellings."""

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from kassaflow.operators.product_list import keyed_product_lists, list_keys, product_lists
from kassaflow.plans import intake, listings, maintenance, orders, reports
from tests import fixture_store as fx


def ordered(df, key, by="position"):
    return [r[key] for r in df.orderBy(by).collect()]


def test_listing_orders_break_ties_by_id(spark):
    s = fx.store(spark)
    assert ordered(listings.customers_newest_first(s.customers), "customer_id") == [2, 3, 1]
    assert ordered(listings.customer_directory(s.customers), "customer_id") == [3, 2, 1]
    assert ordered(listings.products_by_price(s.products), "product_id") == [10, 14, 11, 12, 13]


def test_customer_info_ignores_unknown_and_repeated_ids(spark):
    s = fx.store(spark)
    got = listings.customer_info(s.customers, [1, 1, 42])
    assert [r.customer_id for r in got.collect()] == [1]
    assert got.columns == s.customers.columns


def test_dashboard_counts_unpaid_and_orphan_orders(spark):
    row = orders.dashboard_stats(fx.store(spark)).collect()[0]
    assert tuple(row) == (3, 5, D("250.00"), "Cable")


def test_dashboard_on_empty_tables(spark):
    row = orders.dashboard_stats(fx.empty_store(spark)).collect()[0]
    assert tuple(row) == (0, 0, None, None)
    counts = orders.order_status_counts(fx.empty_store(spark).order_headers, fx.empty_store(spark).customers)
    assert tuple(counts.collect()[0]) == (0, 0)


def test_top_product_pools_names_and_counts_lines(spark):
    s = fx.store(spark)
    assert tuple(orders.top_product(s.order_details, s.products).collect()[0]) == ("Cable", 4)
    top = orders.top_products_k(s.order_details, s.products, 2).orderBy("rank").collect()
    assert [tuple(r) for r in top] == [(1, "Cable", 4), (2, "Mouse", 3)]


def test_order_summary_drops_orphans_keeps_duplicates_and_null_lists(spark):
    rows = orders.order_summary(fx.store(spark)).orderBy("position").collect()
    assert [(r.order_id, r.product_list) for r in rows] == [
        (104, "Cable, Mouse"), (101, None), (102, "Mouse"), (100, "Cable, Cable, Mouse")]
    assert [r.position for r in rows] == [1, 2, 3, 4]


def test_customer_orders_has_no_customer_join(spark):
    rows = orders.customer_orders(fx.store(spark)).collect()
    by_customer = {}
    for r in sorted(rows, key=lambda r: (r.customer_id, r.position)):
        by_customer.setdefault(r.customer_id, []).append(r.order_id)
    assert by_customer[1] == [101, 100]
    assert by_customer[99] == [103]
    assert 3 not in by_customer


def test_status_counts_are_exact_and_for_known_customers(spark):
    s = fx.store(spark)
    assert tuple(orders.order_status_counts(s.order_headers, s.customers).collect()[0]) == (2, 1)


def test_delete_outcomes(spark):
    s = fx.store(spark)
    feed = spark.createDataFrame(
        [(1, fx.ts("2024-03-01"), "10"), (2, fx.ts("2024-03-01"), "13"), (3, fx.ts("2024-03-01"), "55"),
         (4, fx.ts("2024-03-01"), "x1"), (5, fx.ts("2024-03-01"), "13")],
        "request_id bigint, received_at timestamp_ntz, product_ref string")
    result = intake.delete_products(s.products, s.order_details, feed)
    outcomes = {r.request_id: r.outcome for r in result.outcomes.collect()}
    assert outcomes == {1: "in_use", 2: "deleted", 3: "not_found", 4: "bad_id", 5: "deleted"}
    assert sorted(r.product_id for r in result.table.collect()) == [10, 11, 12, 14]


def test_purchase_validation_reasons(spark):
    s = fx.store(spark)
    got = {r.request_id: r.reason for r in intake.validate_purchases(fx.purchases(spark), s.customers, s.products).collect()}
    assert got == {1: None, 2: "bad_method", 3: "missing_method", 4: "unknown_customer",
                   5: "unknown_product", 6: "bad_price", 7: None}


def test_recompute_totals_only_for_chosen_orders(spark):
    s = fx.store(spark)
    changes, updated = maintenance.recompute_order_totals(s.order_headers, s.order_details, [101, 104])
    new = {r.order_id: r.new_total for r in changes.collect()}
    assert new[101] is None and new[104] == D("25.00") and new[102] == D("30.00")
    again, _ = maintenance.recompute_order_totals(updated, s.order_details, [101, 104])
    assert {r.order_id: r.new_total for r in again.collect()} == new


def test_payment_rule_marks_only_paid_orders(spark):
    s = fx.store(spark)
    changes, updated = maintenance.mark_orders_paid(s.order_headers, s.payments)
    got = {r.order_id: (r.old_status, r.new_status) for r in changes.collect()}
    assert got[102] == ("New", "Paid") and got[101] == ("New", "New") and got[104] == ("paid", "paid")
    assert updated.count() == 5


def test_checkout_appends_paid_orders_with_sent_price(spark):
    s = fx.store(spark)
    result = intake.checkout(s, fx.purchases(spark))
    receipts = {r.request_id: r.order_id for r in result.receipts.collect()}
    assert receipts[1] == 105 and receipts[7] == 106
    assert sum(v is not None for v in receipts.values()) == 2
    new = result.new_orders.orderBy("order_id").collect()
    assert [(r.order_id, r.customer_id, r.status, r.total_amount) for r in new] == [
        (105, 3, "Paid", D("6.25")), (106, 3, "Paid", D("6.25"))]
    assert [r.method for r in result.new_payments.collect()] == ["CARD", "CARD"]
    assert result.store.products.count() == 5
    assert result.store.order_headers.count() == 7


def test_stock_and_catalogue_number_formats(spark):
    s = fx.store(spark)
    stock = {r.product_id: (r.price, r.stock) for r in reports.stock_report(s.products).collect()}
    cat = {r.product_id: (r.price, r.availability) for r in reports.catalog_availability(s.products).collect()}
    assert stock[13] == ("1200.5 ₸", "1 шт.") and stock[12][1] is None
    assert cat[13] == ("1,200.5 ₸", "В наличии")
    assert [pid for pid, (_, a) in sorted(cat.items()) if a == "В наличии"] == [10, 13]


def test_search_is_literal_and_case_insensitive(spark):
    s = fx.store(spark)
    report = reports.customer_report(s.customers)

    def ids(term):
        return sorted(r.customer_id for r in reports.search_rows(report, term, ["ref", "full_name", "phone", "email"]).collect())

    assert ids("БОРИС") == [2]
    assert ids("ann555") == [1]
    assert ids("null") == []
    assert ids("") == [1, 2, 3]
    stock_hits = reports.search_stock_report(s.products, "%").collect()
    assert [r.product_id for r in stock_hits] == [14]


def test_labels_skip_null_parts(spark):
    s = fx.store(spark)
    labels = {r.customer_id: r.label for r in reports.customer_labels(s.customers).collect()}
    assert labels == {1: "Zorin Ann", 2: "Abel Борис", 3: "Cy"}
    prof = {r.customer_id: r.initial for r in reports.customer_profiles(s.customers).collect()}
    assert prof == {1: "A", 2: "Б", 3: "C"}


def test_order_report_placeholders(spark):
    rows = {r.order_id: r for r in reports.order_report(fx.store(spark)).collect()}
    assert rows[101].products == "-" and rows[101].total == "0 ₸"
    assert rows[104].total == "0 ₸" and rows[100].total == "212.5 ₸"
    assert rows[100].ref == "#100" and rows[100].day == "2024-02-01"
    hist = {r.order_id: r.products for r in reports.order_history_report(fx.store(spark)).collect()}
    assert hist[101] == "Нет деталей"


def test_dashboard_report_fallbacks(spark):
    row = reports.dashboard_report(fx.empty_store(spark)).collect()[0]
    assert tuple(row) == (0, 0, "0 ₸", "Нет данных")


@pytest.mark.parametrize("with_keys", [True, False])
def test_summary_refresh_equals_rebuild(spark, with_keys):
    s = fx.store(spark)
    line = spark.createDataFrame([(104, 13, 1, None, None), (101, 13, 1, None, None)], s.order_details.schema)
    earlier = s.replace(
        order_headers=s.order_headers.where("order_id != 104").union(
            s.order_headers.where("order_id = 102").withColumn("order_id", F.lit(7).cast("long"))),
        order_details=s.order_details.where("order_id != 102").union(line),
        customers=s.customers.withColumn("last_name", F.when(F.col("customer_id") == 1, "Old").otherwise(F.col("last_name"))))
    stored = (maintenance.order_summary_to_store if with_keys else orders.order_summary)(earlier)
    refreshed, changes = maintenance.refresh_order_summary(s, stored)
    expected = maintenance.order_summary_to_store(s)
    assert sorted(map(str, refreshed.select(*expected.columns).collect())) == sorted(map(str, expected.collect()))
    kinds = {r.order_id: r.change for r in changes.collect()}
    assert kinds == {7: "delete", 100: "update", 101: "update", 102: "update", 104: "insert"}


def test_summary_refresh_lists_only_changed_orders(spark, monkeypatch):
    s = fx.store(spark)
    stored = maintenance.order_summary_to_store(s.replace(order_details=s.order_details.where("order_id != 102")))
    listed = []

    def recorded(lines, products):
        listed.extend(r.order_id for r in lines.select("order_id").distinct().collect())
        return product_lists(lines, products)

    monkeypatch.setattr(maintenance, "product_lists", recorded)
    maintenance.refresh_order_summary(s, stored)
    assert listed == [102]


def test_summary_refresh_writes_product_lists_once(spark, monkeypatch):
    """Orders are numbered and compared without their lists, which are the longest values of a row."""
    from kassaflow.operators import sequence

    s, written, materialize = fx.store(spark), [], sequence.materialize
    stored = materialize(maintenance.order_summary_to_store(s), "stored")

    def recorded(df, label="stage"):
        written.append([c for c in df.columns if c.endswith("product_list")])
        return materialize(df, label)

    for module in (maintenance, sequence):
        monkeypatch.setattr(module, "materialize", recorded)
    _, changes = maintenance.refresh_order_summary(s, stored)
    assert changes.count() == 0
    assert sum(map(len, written)) == 1


def test_product_list_keys_ignore_the_order_of_lines_but_not_repeats(spark):
    products = spark.createDataFrame([(1, "b"), (2, "a"), (3, None)], "product_id long, name string")
    lines = spark.createDataFrame([(1, 1), (1, 2), (2, 2), (2, 1), (3, 1), (3, 1), (4, 2), (4, 2), (5, 3)], "order_id long, product_id long")
    keyed = {r.order_id: (r.product_list, r.list_key) for r in keyed_product_lists(lines, products).collect()}
    assert {i: text for i, (text, _) in keyed.items()} == {1: "a, b", 2: "a, b", 3: "b, b", 4: "a, a"}
    assert {r.order_id: r.list_key for r in list_keys(lines, products).collect()} == {i: key for i, (_, key) in keyed.items()}
    assert len({key for _, key in keyed.values()}) == 3


def test_history_of_chosen_customers_keeps_positions(spark):
    s = fx.store(spark)
    every = {r.order_id: r.position for r in orders.customer_orders(s).collect()}
    chosen = {r.order_id: r.position for r in orders.customer_orders(s, [1, 42]).collect()}
    assert chosen == {100: every[100], 101: every[101]}


def test_orphans_are_found_in_blocks_of_ids(spark):
    from kassaflow.plans import quality
    from kassaflow.sources.store import SCHEMAS, STORE_TABLES, Store

    ids = [-65, -64, -1, 0, 63, 64, 127, 2**62]
    rows = {"customers": [(i, *[None] * 5) for i in (-64, 0, 127)], "products": [],
            "order_headers": [(n, i, None, None, None) for n, i in enumerate([*ids, 63, None])],
            "order_details": [], "payments": [(9, None, None), (10, None, None), (10, None, None)]}
    store = Store(**{name: spark.createDataFrame(rows[name], SCHEMAS[name]) for name in STORE_TABLES})
    want = {("order_without_customer", i, 1 + (i == 63)) for i in ids if i not in (-64, 0, 127)}
    assert {tuple(r) for r in quality.orphan_rows(store).collect()} == want | {("payment_without_order", 10, 2)}
    assert quality._ids_by_block(spark.range(-64, 6400).toDF("ref_id"), "used").count() == 101
