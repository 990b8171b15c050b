"""Weekly sales against plain sums, and the forecast against the mean of the four weeks before."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from kassaflow.plans.forecast import product_demand_forecast
from kassaflow.sources.store import load_store
from tests.compare import data_dir
from tests.fixture_store import empty_store, store, ts


def weekly_sums(tables):
    """End day, and units by (product, week start)."""
    days = {o.order_id: o.order_date.date() for o in tables.order_headers.collect() if o.order_date}
    end = max(days.values()) + dt.timedelta(1)
    units = defaultdict(int)
    for line in tables.order_details.collect():
        if line.order_id in days and line.quantity is not None:
            units[line.product_id, end + dt.timedelta((days[line.order_id] - end).days // 7 * 7)] += line.quantity
    return end, units


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_weeks_and_error(spark, sf):
    tables = load_store(spark, data_dir(sf))
    end, units = weekly_sums(tables)
    rows = product_demand_forecast(tables.products, tables.order_headers, tables.order_details).collect()
    starts = [end + dt.timedelta(7 * week) for week in range(-8, 4)]
    products = [r[0] for r in tables.products.select("product_id").collect()]
    assert Counter((r.product_id, r.week_start) for r in rows) == Counter((p, s) for p in products for s in starts[4:])
    assert all(r.actual_units == (units[r.product_id, r.week_start] if r.week_start < end else None) for r in rows)
    assert all(r.forecast_units >= 0 for r in rows)
    past = [r for r in rows if r.week_start < end]
    error = sum(abs(r.actual_units - r.forecast_units) for r in past)
    simple = sum(abs(r.actual_units - sum(units[r.product_id, s] for s in starts[:4]) / 4) for r in past)
    assert error < simple


def test_past_forecasts_ignore_the_weeks_they_forecast(spark):
    tables = store(spark)
    before = product_demand_forecast(tables.products, tables.order_headers, tables.order_details)
    more = spark.createDataFrame([(100 + i % 5, 13, 1000, None, None) for i in range(9)], tables.order_details.schema)
    after = product_demand_forecast(tables.products, tables.order_headers, tables.order_details.union(more))
    day = ts("2024-02-05").date()

    def forecasts(df):
        return {(r.product_id, r.week_start): r.forecast_units for r in df.collect() if r.week_start < day}

    assert forecasts(before) == forecasts(after) and len(forecasts(before)) == 20


def test_no_orders(spark):
    tables = empty_store(spark)
    assert product_demand_forecast(store(spark).products, tables.order_headers, tables.order_details).collect() == []
