"""The stored search index against the plain searches, and stored customer pages against the full result."""

import os
import re
from collections import Counter

import pytest

from kassaflow import jobs
from kassaflow.plans import reports, search
from kassaflow.plans.orders import customer_orders
from kassaflow.sources.store import load_store
from tests.compare import data_dir

TERMS = ["", "#", "а", "ов", "ева", "КАС", "%", "_", " ₸", "в наличии", "\n1", "2025-1", "kestral", "@почта", "nowhere at all",
         "aaaa", "00 ₸New", "É"]


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("index") / "odd")
    return folder, jobs.search_index(spark, data_dir("odd"), folder)


def test_matches_count_rows_with_each_gram(spark, index):
    want = Counter()
    for report, rows in search.searched_reports(load_store(spark, data_dir("odd"))).items():
        columns, sep = reports.SEARCHED[report]
        for r in rows.selectExpr(f"lower(concat_ws('{sep}', {','.join(columns)})) as t").collect():
            want.update({(report, r.t[i:i + 3]) for i in range(len(r.t) - 2)})
    rows = index[1].collect()
    assert {(r.report, r.gram): r.matches for r in rows} == want and len(rows) == len(want)


@pytest.mark.parametrize("report", list(search.ID))
def test_every_term_finds_the_rows_of_its_search(spark, index, report):
    rows = search.searched_reports(load_store(spark, data_dir("odd")))[report].cache()
    for term in TERMS:
        got = jobs.search_stored(spark, index[0], report, term)
        assert got.columns == rows.columns
        assert Counter(got.collect()) == Counter(reports.search_rows(rows, term, *reports.SEARCHED[report]).collect()), term


def test_a_term_reads_its_own_entries(spark, index):
    plan = jobs.search_stored(spark, index[0], "orders", "kestral")._jdf.queryExecution().toString()
    assert re.search(r"PushedFilters: \[.*In\(gram, \[[^\]]*kes", plan)


def test_pages_equal_profiles_and_histories(spark, scratch):
    store, out = load_store(spark, data_dir("odd")), os.path.join(scratch, "pages")
    pages = [tuple(r) for r in jobs.customer_history_lookup(spark, data_dir("odd"), output=out).collect()]
    orders = {}
    for r in customer_orders(store).collect():
        orders.setdefault(r.customer_id, []).append(tuple(r)[1:])
    want = [(*p, *o) for p in reports.customer_profiles(store.customers).collect() for o in orders.get(p.customer_id, [(None,) * 6])]
    assert Counter(pages) == Counter(want)

    busy = Counter(p[0] for p in pages).most_common(1)[0][0]
    idle = next(p[0] for p in pages if p[4] is None)
    some = jobs.stored_customer_pages(spark, out, [busy, idle, busy, 10 ** 12])
    assert Counter(map(tuple, some.collect())) == Counter(p for p in pages if p[0] in (busy, idle))


def test_one_page_reads_one_bucket_without_a_shuffle(spark, scratch):
    jobs.customer_history_lookup(spark, data_dir("sf0.001"), [1], scratch + "/pages")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = jobs.stored_customer_pages(spark, scratch + "/pages", [1])._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "Exchange" not in plan and plan.count("SelectedBucketsCount: 1 out of 8") == 2


def test_one_entry_lists_all_rows_with_a_gram(spark, scratch):
    rows = spark.createDataFrame([(1, "Lamp 😀é", "5 ₸", "1"), (1, "Lamp 😀é", "5 ₸", "1"), (None, "lamp", "5 ₸", None), (2, "", None, None)],
                                 "product_id bigint, name string, price string, stock string")
    matches = {r.gram: r.matches for r in search.write_search_index({"stock": rows.coalesce(1)}, scratch + "/index").collect()}
    assert matches["lam"] == 3 and matches[" 😀é"] == 2 and matches["p5 "] == 1
    assert spark.read.parquet(scratch + "/index/stock/grams").count() == len(matches)
    for term in ("LAMP", "😀É5", "5 ₸1", "lamps"):
        got = search.search_stored(spark, scratch + "/index", "stock", term)
        assert Counter(got.collect()) == Counter(reports.search_rows(rows, term, *reports.SEARCHED["stock"]).collect()), term
