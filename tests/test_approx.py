"""Approximate figures stay within their stated error of the exact values."""

import math

import pytest

from kassaflow import jobs
from tests.compare import data_dir, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def test_buyers_per_product(spark, folder):
    got = {r.product_id: r.buyers for r in jobs.approx_buyers_per_product(spark, folder).collect()}
    exact = dict(duck(folder).execute("""
        SELECT d.product_id, count(DISTINCT o.customer_id) FROM order_details d JOIN order_headers o USING (order_id)
        WHERE d.product_id IS NOT NULL AND o.customer_id IS NOT NULL GROUP BY 1""").fetchall())
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(got[k] - v) <= max(0.05 * v, 2)


def test_daily_buyers(spark, folder):
    got = {r.day: (r.orders, r.buyers) for r in jobs.approx_daily_buyers(spark, folder).collect()}
    exact = {d: (n, b) for d, n, b in duck(folder).execute("""
        SELECT order_date::DATE, count(*), count(DISTINCT customer_id) FROM order_headers
        WHERE order_date IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1""").fetchall()}
    assert got.keys() == exact.keys()
    for k, (n, b) in exact.items():
        assert got[k][0] == n and abs(got[k][1] - b) <= max(0.02 * b, 2)


def test_order_value_quantiles(spark, folder):
    con = duck(folder)
    for r in jobs.order_value_quantiles(spark, folder).collect():
        values = [v for (v,) in con.execute(
            "SELECT total_amount FROM order_headers WHERE date_trunc('month', order_date)::DATE = ? "
            "AND total_amount IS NOT NULL ORDER BY 1", [r.month]).fetchall()]
        n = len(values)
        assert r.orders == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i for i, v in enumerate(values, 1) if v == got]
            target = math.ceil(q * n)
            assert ranks and min(abs(i - target) for i in ranks) <= 0.01 * n + 1


def test_heavy_hitters(spark, folder):
    share = 0.01
    got = {r.name: r.approx_lines for r in jobs.heavy_hitter_products(spark, folder, share).collect()}
    exact = dict(duck(folder).execute(
        "SELECT p.name, count(*) FROM order_details d JOIN products p USING (product_id) GROUP BY 1").fetchall())
    total = sum(exact.values())
    for name, n in exact.items():
        if n > share * total:
            assert name in got
        if n < share * total / 2:
            assert name not in got
    for name, n in got.items():
        assert abs(n - exact[name]) <= share * total / 2


def test_stratified_sample(spark, folder):
    fraction = 0.05
    a = jobs.sample_orders_by_status(spark, folder, fraction, seed=7)
    b = jobs.sample_orders_by_status(spark, folder, fraction, seed=7)
    assert sorted(r.order_id for r in a.collect()) == sorted(r.order_id for r in b.collect())
    kept = {}
    for r in a.collect():
        kept[r.status] = kept.get(r.status, 0) + 1
    for status, n in duck(folder).execute("SELECT status, count(*) FROM order_headers GROUP BY 1").fetchall():
        k = kept.get(status, 0)
        assert abs(k - fraction * n) <= 4 * math.sqrt(n * fraction * (1 - fraction)) + 1


@pytest.mark.parametrize("margin", [0.01, -0.4])
def test_lower_medians_exact_with_ties_and_small_groups(spark, margin):
    import random

    from kassaflow.plans.approx import lower_medians

    rnd = random.Random(9)
    rows = []
    for g in range(6):
        n = [1, 2, 3, 10, 997, 5000][g]
        rows += [(g, rnd.choice([rnd.randint(0, 50), rnd.randint(0, 5)])) for _ in range(n)]
    df = spark.createDataFrame(rows, "g int, v int")
    # A negative margin inverts the bracket and forces the fallback path.
    got = {r.g: (r.n, r.median) for r in lower_medians(df, "g", "v", margin).collect()}
    for g in range(6):
        vals = sorted(v for gg, v in rows if gg == g)
        assert got[g] == (len(vals), vals[math.ceil(len(vals) / 2) - 1])
