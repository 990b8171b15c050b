"""Reference SQL (DuckDB dialect) for the queries whose result it can state, keyed by query name.

Each statement lives beside the code of its query; this module only gathers them.
Tables are views under their own names. The tests run each statement in DuckDB
and compare its rows with the Spark job's.
"""

from kassaflow.plans import analytics, approx, feeds, intake, listings, maintenance, orders, quality, reports
from kassaflow.sources import requests

LATE_PURCHASE_REQUESTS_SQL = """
SELECT request_id, requested_at, received_at,
       floor((epoch_us(received_at) - epoch_us(requested_at)) / 1000000)::BIGINT AS delay_seconds
FROM (SELECT DISTINCT ON (request_id) * FROM purchase_requests)
WHERE requested_at IS NOT NULL AND epoch_us(received_at) - epoch_us(requested_at) > 3600000000
"""

SNAPSHOT_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS row_count FROM {t}"
    for t in ("customers", "products", "order_headers", "order_details", "payments"))

REFERENCE_SQL: dict[str, str] = {
    "customers_newest_first": listings.CUSTOMERS_NEWEST_FIRST_SQL,
    "customer_directory": listings.CUSTOMER_DIRECTORY_SQL,
    "customer_info": listings.CUSTOMER_INFO_SQL,
    "products_by_price": listings.PRODUCTS_BY_PRICE_SQL,
    "top_product": orders.TOP_PRODUCT_SQL,
    "top_products_k": orders.TOP_PRODUCTS_K_SQL,
    "dashboard_stats": orders.DASHBOARD_STATS_SQL,
    "dashboard_refresh": orders.DASHBOARD_REFRESH_SQL,
    "dashboard_stream": orders.DASHBOARD_REFRESH_SQL,
    "order_summary": orders.ORDER_SUMMARY_SQL,
    "customer_orders": orders.CUSTOMER_ORDERS_SQL,
    "order_status_counts": orders.ORDER_STATUS_COUNTS_SQL,
    "latest_order_per_customer": orders.LATEST_ORDER_PER_CUSTOMER_SQL,
    "running_spend_per_customer": orders.RUNNING_SPEND_PER_CUSTOMER_SQL,
    "customer_labels": reports.CUSTOMER_LABELS_SQL,
    "customer_profiles": reports.CUSTOMER_PROFILES_SQL,
    "customer_report": reports.CUSTOMER_REPORT_SQL,
    "order_report": reports.ORDER_REPORT_SQL,
    "order_history_report": reports.ORDER_HISTORY_REPORT_SQL,
    "stock_report": reports.STOCK_REPORT_SQL,
    "catalog_availability": reports.CATALOG_AVAILABILITY_SQL,
    "dashboard_report": reports.DASHBOARD_REPORT_SQL,
    "search_customer_report": reports.SEARCH_CUSTOMER_REPORT_SQL,
    "search_order_report": reports.SEARCH_ORDER_REPORT_SQL,
    "search_stock_report": reports.SEARCH_STOCK_REPORT_SQL,
    "search_catalog": reports.SEARCH_CATALOG_SQL,
    "purchase_confirmations": reports.PURCHASE_CONFIRMATIONS_SQL,
    "revenue_by_month": analytics.REVENUE_BY_MONTH_SQL,
    "daily_status_counts": analytics.DAILY_STATUS_COUNTS_SQL,
    "product_sales": analytics.PRODUCT_SALES_SQL,
    "customer_lifetime_value": analytics.CUSTOMER_LIFETIME_VALUE_SQL,
    "customer_cohort_retention": analytics.CUSTOMER_COHORT_RETENTION_SQL,
    "basket_pairs": analytics.BASKET_PAIRS_SQL,
    "order_total_outliers": approx.ORDER_TOTAL_OUTLIERS_SQL,
    "purchase_sessions": feeds.PURCHASE_SESSIONS_SQL,
    "repeated_purchase_requests": feeds.REPEATED_PURCHASE_REQUESTS_SQL,
    "orphan_rows": quality.ORPHAN_ROWS_SQL,
    "unused_products": quality.UNUSED_PRODUCTS_SQL,
    "out_of_stock_sales": quality.OUT_OF_STOCK_SALES_SQL,
    "price_mismatch_lines": quality.PRICE_MISMATCH_LINES_SQL,
    "incomplete_checkouts": quality.INCOMPLETE_CHECKOUTS_SQL,
    "order_total_audit": quality.ORDER_TOTAL_AUDIT_SQL,
    "payment_reconciliation": quality.PAYMENT_RECONCILIATION_SQL,
    "payment_method_mix": quality.PAYMENT_METHOD_MIX_SQL,
    "duplicate_customer_emails": quality.DUPLICATE_CUSTOMER_EMAILS_SQL,
    "duplicate_product_names": quality.DUPLICATE_PRODUCT_NAMES_SQL,
    "table_quality_profile": quality.TABLE_QUALITY_PROFILE_SQL,
    "parse_signup_requests": requests.PARSE_SIGNUP_REQUESTS_SQL,
    "parse_product_requests": requests.PARSE_PRODUCT_REQUESTS_SQL,
    "parse_purchase_requests": requests.PARSE_PURCHASE_REQUESTS_SQL,
    "parse_delete_requests": requests.PARSE_DELETE_REQUESTS_SQL,
    "add_customers": intake.ADD_CUSTOMERS_SQL,
    "add_products": intake.ADD_PRODUCTS_SQL,
    "delete_products": intake.DELETE_PRODUCTS_SQL,
    "checkout_batch": intake.CHECKOUT_BATCH_SQL,
    "checkout_stream": intake.CHECKOUT_BATCH_SQL,
    "signup_stream": intake.ADD_CUSTOMERS_SQL,
    "recompute_order_totals": maintenance.RECOMPUTE_ORDER_TOTALS_SQL,
    "mark_orders_paid": maintenance.MARK_ORDERS_PAID_SQL,
    "snapshot_tables": SNAPSHOT_TABLES_SQL,
    "order_summary_export": orders.ORDER_SUMMARY_SQL,
    "order_summary_refresh": orders.ORDER_SUMMARY_SQL,
    "late_purchase_requests": LATE_PURCHASE_REQUESTS_SQL,
}
