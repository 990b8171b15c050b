"""Physical plans: no Python UDFs in any job, and scans read only the columns a job needs."""

import pytest

from kassaflow import jobs
from kassaflow.plans import orders
from kassaflow.sources.store import load_store
from tests.compare import data_dir

JOBS = ["customers_newest_first", "customer_directory", "products_by_price", "top_product", "top_products_k",
        "dashboard_stats", "order_summary", "customer_orders", "order_status_counts", "order_report",
        "order_history_report", "stock_report", "catalog_availability", "search_order_report",
        "revenue_by_month", "product_sales", "customer_lifetime_value", "basket_pairs",
        "approx_buyers_per_product", "order_value_quantiles", "order_total_outliers", "purchase_sessions",
        "repeated_purchase_requests", "orphan_rows", "payment_reconciliation", "parse_purchase_requests",
        "latest_order_per_customer", "running_spend_per_customer", "customer_cohort_retention"]


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", JOBS)
def test_no_python_udf(spark, capsys, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")), capsys)
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in text


def test_summary_scans_are_pruned_and_lines_aggregated_first(spark, capsys):
    text = plan_text(orders.order_summary_rows(load_store(spark, data_dir("sf0.001"))), capsys)
    scans = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert len(scans) == 4
    assert not any(c in line for line in scans for c in ("email", "phone", "unit_price", "quantity", "stock"))
    assert "partial_listagg" in text
