"""Job entry points: each takes ``(spark, source)`` where ``source`` is the folder holding
the store tables and request feeds as ``<name>.parquet``, and returns a DataFrame.

Jobs that write (bulk updates, snapshots, exports) take an ``output`` folder; when it
is omitted they write to a new folder under the session's ``spark.checkpoint.dir``.
Their returned DataFrame is read back from what they wrote, so collecting it does
not run the job a second time.

Run one from the command line with ``python -m kassaflow.jobs NAME SOURCE [key=value ...]``.
"""

from __future__ import annotations

import ast
import secrets
import sys
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassaflow.plans import (
    analytics, approx, changes, feeds, forecast, history, identity, intake, listings, maintenance, matching, models, orders, pseudonyms, quality, replay,
    reports, search)
from kassaflow.sources import requests as rq
from kassaflow.sources.sinks import export_json_lines, fresh_folder, read_json_lines, run_together, write_parquet
from kassaflow.sources.store import FEEDS, STORE_TABLES, Store, load, load_store, table_path
from kassaflow.streaming.dashboard import latest_figures, start_dashboard_stream
from kassaflow.streaming.intake import start_checkout_stream, start_signup_stream
from kassaflow.streaming.ledger import BatchLedger
from kassaflow.streaming.monitors import latest_window_counts, start_late_request_quarantine, start_purchase_window_counts

DEFAULT_CUSTOMER_IDS = (1, 2, 3, 999999999999)


def _store(spark: SparkSession, source: str) -> Store:
    """The store tables with their declared columns only, for jobs that don't return or write whole rows."""
    return load_store(spark, source, keep_extra=False)


def _out(spark: SparkSession, output: str | None, label: str) -> str:
    return output if output else fresh_folder(spark, label)


def _write_table(after: DataFrame, added: DataFrame, path: str, full_copy: bool) -> None:
    """Write the table after an append job: in full, or only its added rows as ``<path>_added``."""
    write_parquet(after if full_copy else added, path if full_copy else f"{path}_added")


# ---------------------------------------------------------------- listings and orders

def customers_newest_first(spark: SparkSession, source: str) -> DataFrame:
    """Every customer with all columns and its place, newest registration first."""
    return listings.customers_newest_first(load(spark, source, "customers"))


def customer_directory(spark: SparkSession, source: str) -> DataFrame:
    """Customer ids and names with their place in last-name order, for pickers."""
    return listings.customer_directory(load(spark, source, "customers"))


def customer_info(spark: SparkSession, source: str, ids=DEFAULT_CUSTOMER_IDS) -> DataFrame:
    """All columns of the customers with the given ids."""
    return listings.customer_info(load(spark, source, "customers"), ids)


def products_by_price(spark: SparkSession, source: str) -> DataFrame:
    """Every product with all columns and its place, cheapest first."""
    return listings.products_by_price(load(spark, source, "products"))


def top_product(spark: SparkSession, source: str) -> DataFrame:
    """The product name on the most order lines, with its line count."""
    s = _store(spark, source)
    return orders.top_product(s.order_details, s.products)


def top_products_k(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """The k product names on the most order lines, ranked."""
    s = _store(spark, source)
    return orders.top_products_k(s.order_details, s.products, k)


def dashboard_stats(spark: SparkSession, source: str) -> DataFrame:
    """Customer count, order count, stored revenue and best-selling name in one row."""
    return orders.dashboard_stats(_store(spark, source))


def dashboard_refresh(spark: SparkSession, source: str) -> DataFrame:
    """The dashboard figures plus New and Paid order counts, in one row."""
    return orders.dashboard_refresh(_store(spark, source))


def order_summary(spark: SparkSession, source: str) -> DataFrame:
    """The admin order list: orders of known customers with names, product list and place."""
    return orders.order_summary(_store(spark, source))


def customer_orders(spark: SparkSession, source: str, ids=None) -> DataFrame:
    """Every customer's purchase history with product lists, numbered newest first (or only ``ids``')."""
    return orders.customer_orders(_store(spark, source), ids)


def order_status_counts(spark: SparkSession, source: str) -> DataFrame:
    """Counts of orders of known customers with status exactly New and exactly Paid."""
    s = _store(spark, source)
    return orders.order_status_counts(s.order_headers, s.customers)


def latest_order_per_customer(spark: SparkSession, source: str) -> DataFrame:
    """Each customer's most recent order."""
    return orders.latest_order_per_customer(load(spark, source, "order_headers"))


def running_spend_per_customer(spark: SparkSession, source: str) -> DataFrame:
    """Each order's number within its customer's history and the running stored spend."""
    return orders.running_spend_per_customer(load(spark, source, "order_headers"))


# ---------------------------------------------------------------- display text and search

def customer_labels(spark: SparkSession, source: str) -> DataFrame:
    """Picker labels: last name then first name."""
    return reports.customer_labels(load(spark, source, "customers"))


def customer_profiles(spark: SparkSession, source: str) -> DataFrame:
    """Profile headers: display name, email and initial."""
    return reports.customer_profiles(load(spark, source, "customers"))


def customer_report(spark: SparkSession, source: str) -> DataFrame:
    """The contact list as display text."""
    return reports.customer_report(load(spark, source, "customers"))


def order_report(spark: SparkSession, source: str) -> DataFrame:
    """The admin order list as display text."""
    return reports.order_report(_store(spark, source))


def order_history_report(spark: SparkSession, source: str) -> DataFrame:
    """Every purchase history as display text."""
    return reports.order_history_report(_store(spark, source))


def stock_report(spark: SparkSession, source: str) -> DataFrame:
    """The stock list as display text."""
    return reports.stock_report(load(spark, source, "products"))


def catalog_availability(spark: SparkSession, source: str) -> DataFrame:
    """The shop catalogue as display text with an in-stock label."""
    return reports.catalog_availability(load(spark, source, "products"))


def dashboard_report(spark: SparkSession, source: str) -> DataFrame:
    """The dashboard figures as display text with their fallbacks."""
    return reports.dashboard_report(_store(spark, source))


def search_customer_report(spark: SparkSession, source: str, term: str = "ЕВА") -> DataFrame:
    """Contact-list rows whose text contains the search term, ignoring case."""
    return reports.search_customer_report(load(spark, source, "customers"), term)


def search_order_report(spark: SparkSession, source: str, term: str = "kestral") -> DataFrame:
    """Order-list rows whose text contains the search term, ignoring case."""
    return reports.search_order_report(_store(spark, source), term)


def search_stock_report(spark: SparkSession, source: str, term: str = "%") -> DataFrame:
    """Stock-list rows whose text contains the search term, ignoring case."""
    return reports.search_stock_report(load(spark, source, "products"), term)


def search_catalog(spark: SparkSession, source: str, term: str = "в наличии") -> DataFrame:
    """Catalogue rows whose text contains the search term, ignoring case."""
    return reports.search_catalog(load(spark, source, "products"), term)


def search_index(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Write an index of all text that the four searches look in; returns how many rows hold each three characters.

    Everything goes to ``output``, from which ``search_stored`` answers any term.
    """
    out = _out(spark, output, "search_index")
    return search.write_search_index(search.searched_reports(_store(spark, source)), out)


def search_stored(spark: SparkSession, source: str, report: str = "orders", term: str = "kestral") -> DataFrame:
    """The rows of ``report`` ('customers', 'orders', 'stock' or 'catalog') with ``term``, from the index in ``source``."""
    return search.search_stored(spark, source, report, term)


def customer_history_lookup(spark: SparkSession, source: str, ids=None, output: str | None = None) -> DataFrame:
    """Store every customer's profile and purchase history, and return the pages of ``ids`` (of all by default).

    ``stored_customer_pages`` opens further pages from the same ``output``.
    """
    out = _out(spark, output, "customer_history")
    history.write_customer_histories(_store(spark, source), out)
    return history.customer_pages(spark, out, ids)


def stored_customer_pages(spark: SparkSession, source: str, ids=None) -> DataFrame:
    """Profiles with purchase histories of the customers ``ids``, from what ``customer_history_lookup`` wrote to ``source``."""
    return history.customer_pages(spark, source, ids)


# ---------------------------------------------------------------- analytics

def revenue_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Orders, stored revenue and paid orders per calendar month."""
    return analytics.revenue_by_month(load(spark, source, "order_headers"))


def daily_status_counts(spark: SparkSession, source: str) -> DataFrame:
    """Orders per day and stored status spelling."""
    return analytics.daily_status_counts(load(spark, source, "order_headers"))


def product_sales(spark: SparkSession, source: str) -> DataFrame:
    """Lines, units, line revenue and distinct orders per product id."""
    s = _store(spark, source)
    return analytics.product_sales(s.order_details, s.products)


def customer_lifetime_value(spark: SparkSession, source: str) -> DataFrame:
    """Order count, stored spend and first and last order per customer."""
    s = _store(spark, source)
    return analytics.customer_lifetime_value(s.customers, s.order_headers)


def customer_cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Monthly sign-up cohorts and their active customers in each later month."""
    s = _store(spark, source)
    return analytics.customer_cohort_retention(s.customers, s.order_headers)


def basket_pairs(spark: SparkSession, source: str, min_orders: int = 2) -> DataFrame:
    """Pairs of product names bought in the same order, with their order counts."""
    s = _store(spark, source)
    return analytics.basket_pairs(s.order_details, s.products, min_orders)


def approx_buyers_per_product(spark: SparkSession, source: str) -> DataFrame:
    """Estimated distinct buyers per product."""
    s = _store(spark, source)
    return approx.approx_buyers_per_product(s.order_details, s.order_headers)


def approx_daily_buyers(spark: SparkSession, source: str) -> DataFrame:
    """Orders and estimated distinct buyers per day."""
    return approx.approx_daily_buyers(load(spark, source, "order_headers"))


def order_value_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order totals per month."""
    return approx.order_value_quantiles(load(spark, source, "order_headers"))


def heavy_hitter_products(spark: SparkSession, source: str, share: float = 0.01) -> DataFrame:
    """Product names carrying more than a share of all counted order lines."""
    s = _store(spark, source)
    return approx.heavy_hitter_products(s.order_details, s.products, share)


def sample_orders_by_status(spark: SparkSession, source: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A reproducible sample keeping each order with a fixed probability."""
    return approx.sample_orders_by_status(load(spark, source, "order_headers"), fraction, seed)


def order_total_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Orders whose total is far above their month's median order."""
    return approx.order_total_outliers(load(spark, source, "order_headers"))


def purchase_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Each customer's purchase requests grouped into sessions split at long gaps."""
    return feeds.purchase_sessions(load(spark, source, "purchase_requests"))


def repeated_purchase_requests(spark: SparkSession, source: str) -> DataFrame:
    """Purchase requests repeating an earlier body within seconds."""
    return feeds.repeated_purchase_requests(load(spark, source, "purchase_requests"))


def customer_identity_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Groups of customers linked by a shared email or phone."""
    return identity.customer_identity_clusters(load(spark, source, "customers"))


def fuzzy_customer_matches(spark: SparkSession, source: str) -> DataFrame:
    """Groups of customers that are probably one person despite typos and transliteration."""
    return identity.fuzzy_customer_matches(load(spark, source, "customers"))


def customer_match_quality(spark: SparkSession, source: str) -> DataFrame:
    """How well the fuzzy matching tells copies of customers, changed in known ways, from other people."""
    return matching.customer_match_quality(load(spark, source, "customers", keep_extra=False))


def duplicate_review_scores(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Score the staff's list of possible duplicates with a model of their verdicts, beside the fixed rule.

    Writes ``scores``, ``quality`` (precision and recall of both) and the ``model`` for later pairs under ``output``.
    """
    out = _out(spark, output, "duplicate_review")
    pairs = load(spark, source, "reviewed_pairs", keep_extra=False)
    scores, model = matching.duplicate_review_scores(pairs)
    write_parquet(scores, f"{out}/scores")
    scores = spark.read.parquet(f"{out}/scores")
    write_parquet(matching.review_quality(scores), f"{out}/quality")
    if model is not None:
        model.save(f"{out}/model")
    return scores


def customer_segments(spark: SparkSession, source: str) -> DataFrame:
    """Customers clustered into spending segments by recency, frequency and spend."""
    s = _store(spark, source)
    return models.customer_segments(s.customers, s.order_headers)


def product_recommendations(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """Top products each buyer has not bought yet, from collaborative filtering."""
    s = _store(spark, source)
    return models.product_recommendations(s.order_headers, s.order_details, s.products, k)


def repeat_purchase_model(spark: SparkSession, source: str) -> DataFrame:
    """Each customer's chance of ordering again within 90 days."""
    s = _store(spark, source)
    return models.repeat_purchase_model(s.customers, s.order_headers, s.payments)


def product_demand_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Each product's weekly unit sales: the last four weeks against their forecast, and the next four."""
    s = _store(spark, source)
    return forecast.product_demand_forecast(s.products, s.order_headers, s.order_details)


# ---------------------------------------------------------------- data quality

def orphan_rows(spark: SparkSession, source: str) -> DataFrame:
    """References to customers, orders or products that do not exist."""
    return quality.orphan_rows(_store(spark, source))


def unused_products(spark: SparkSession, source: str) -> DataFrame:
    """Products no order line uses."""
    return quality.unused_products(load(spark, source, "products"), load(spark, source, "order_details", keep_extra=False))


def out_of_stock_sales(spark: SparkSession, source: str) -> DataFrame:
    """Products shown as unavailable that still appear on order lines."""
    s = _store(spark, source)
    return quality.out_of_stock_sales(s.products, s.order_details)


def price_mismatch_lines(spark: SparkSession, source: str) -> DataFrame:
    """Order lines whose sent price differs from the catalogue price."""
    s = _store(spark, source)
    return quality.price_mismatch_lines(s.order_details, s.products)


def incomplete_checkouts(spark: SparkSession, source: str) -> DataFrame:
    """Orders without any line."""
    s = _store(spark, source)
    return quality.incomplete_checkouts(s.order_headers, s.order_details)


def order_total_audit(spark: SparkSession, source: str) -> DataFrame:
    """Orders whose stored total differs from the sum of their lines."""
    s = _store(spark, source)
    return quality.order_total_audit(s.order_headers, s.order_details)


def payment_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Every order against its payments, with a verdict."""
    s = _store(spark, source)
    return quality.payment_reconciliation(s.order_headers, s.payments)


def payment_method_mix(spark: SparkSession, source: str) -> DataFrame:
    """Payments and amounts per payment method, case ignored."""
    return quality.payment_method_mix(load(spark, source, "payments"))


def duplicate_customer_emails(spark: SparkSession, source: str) -> DataFrame:
    """Emails registered by several customers, ignoring case and outer spaces."""
    return quality.duplicate_customer_emails(load(spark, source, "customers"))


def duplicate_product_names(spark: SparkSession, source: str) -> DataFrame:
    """Product names used by several products, with their price range."""
    return quality.duplicate_product_names(load(spark, source, "products"))


def table_quality_profile(spark: SparkSession, source: str) -> DataFrame:
    """Rows, NULLs and distinct values per column of the nine tables."""
    tables = {name: load(spark, source, name, keep_extra=False) for name in STORE_TABLES + FEEDS}
    return quality.table_quality_profile(tables)


# ---------------------------------------------------------------- request decoding

def parse_signup_requests(spark: SparkSession, source: str) -> DataFrame:
    """Sign-up bodies decoded to customer fields, with a reject reason."""
    return rq.decode_signups(load(spark, source, "signup_requests"))


def parse_product_requests(spark: SparkSession, source: str) -> DataFrame:
    """New-product bodies decoded to name, price and stock, with a reject reason."""
    return rq.decode_products(load(spark, source, "product_requests"))


def parse_purchase_requests(spark: SparkSession, source: str) -> DataFrame:
    """Checkout bodies decoded to ids, price and method, with a reject reason."""
    return rq.decode_purchases(load(spark, source, "purchase_requests"))


def parse_delete_requests(spark: SparkSession, source: str) -> DataFrame:
    """Delete path text bound to a product id, with a reject reason."""
    return rq.decode_deletes(load(spark, source, "delete_requests"))


# ---------------------------------------------------------------- writes

def add_customers(spark: SparkSession, source: str, output: str | None = None, full_copy: bool = True) -> DataFrame:
    """Writes ``customers``, ``rejected`` and ``outcomes`` under ``output``; returns the outcomes.

    With ``full_copy=False`` only the appended rows are written, as ``customers_added``:
    the table is then the source table plus that folder, and no existing row is copied.
    """
    out = _out(spark, output, "add_customers")
    result = intake.add_customers(load(spark, source, "customers"), load(spark, source, "signup_requests"))
    write_parquet(result.outcomes, f"{out}/outcomes")
    _write_table(result.table, result.added, f"{out}/customers", full_copy)
    write_parquet(result.rejected, f"{out}/rejected")
    return spark.read.parquet(f"{out}/outcomes")


def add_products(spark: SparkSession, source: str, output: str | None = None, full_copy: bool = True) -> DataFrame:
    """Writes ``products``, ``rejected`` and ``outcomes`` under ``output``; returns the outcomes.

    ``full_copy=False`` writes only the appended rows, as ``products_added``.
    """
    out = _out(spark, output, "add_products")
    result = intake.add_products(load(spark, source, "products"), load(spark, source, "product_requests"))
    write_parquet(result.outcomes, f"{out}/outcomes")
    _write_table(result.table, result.added, f"{out}/products", full_copy)
    write_parquet(result.rejected, f"{out}/rejected")
    return spark.read.parquet(f"{out}/outcomes")


def delete_products(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Writes the reduced ``products`` and ``outcomes`` under ``output``; returns the outcomes."""
    out = _out(spark, output, "delete_products")
    result = intake.delete_products(load(spark, source, "products"), load(spark, source, "order_details"),
                                    load(spark, source, "delete_requests"))
    write_parquet(result.outcomes, f"{out}/outcomes")
    write_parquet(result.table, f"{out}/products")
    return spark.read.parquet(f"{out}/outcomes")


def checkout_batch(spark: SparkSession, source: str, output: str | None = None, full_copy: bool = True) -> DataFrame:
    """Writes ``order_headers``, ``order_details``, ``payments``, ``receipts`` and ``rejected``.

    ``full_copy=False`` writes only the new orders, lines and payments (as
    ``order_headers_added`` and so on), so a large order history is not copied.
    """
    out = _out(spark, output, "checkout_batch")
    result = intake.checkout(load_store(spark, source), load(spark, source, "purchase_requests"))
    write_parquet(result.receipts, f"{out}/receipts")
    receipts = spark.read.parquet(f"{out}/receipts")
    _write_table(result.store.order_headers, result.new_orders, f"{out}/order_headers", full_copy)
    _write_table(result.store.order_details, result.new_lines, f"{out}/order_details", full_copy)
    _write_table(result.store.payments, result.new_payments, f"{out}/payments", full_copy)
    write_parquet(result.rejected, f"{out}/rejected")
    return receipts


def purchase_confirmations(spark: SparkSession, source: str) -> DataFrame:
    """The notice for every purchase that checkout accepts, with the buyer's name and email."""
    return reports.purchase_confirmations(_store(spark, source), load(spark, source, "purchase_requests"))


def _write_store(store: Store, out: str) -> None:
    for name in STORE_TABLES:
        write_parquet(getattr(store, name), f"{out}/{name}.parquet")


def replay_request_log(spark: SparkSession, source: str, output: str | None = None, feeds: str | None = None) -> DataFrame:
    """Apply all four request feeds in arrival order; returns ``feed, request_id, entity_id, outcome``.

    Writes the five store tables after the last request, as ``<table>.parquet`` like the source, and ``outcomes`` and
    ``rejected`` under ``output``. The feeds are read from the folder ``feeds``, by default the source folder.
    """
    out = _out(spark, output, "replay_request_log")
    result = replay.replay_request_log(load_store(spark, source), *[
        load(spark, feeds or source, f"{feed}_requests", keep_extra=False) for feed in replay.FEED_ORDER])
    write_parquet(result.outcomes, f"{out}/outcomes")
    write_parquet(result.rejected, f"{out}/rejected")
    _write_store(result.store, out)
    return spark.read.parquet(f"{out}/outcomes")


def merge_duplicate_customers(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Merge customer records that share contacts; returns the merged customers with their records and orders.

    Writes ``customers.parquet``, ``order_headers.parquet`` and ``replaced`` (old and surviving id) under ``output``.
    """
    out = _out(spark, output, "merge_duplicate_customers")
    result = identity.merge_duplicate_customers(load(spark, source, "customers"), load(spark, source, "order_headers"))
    write_parquet(result.customers, f"{out}/customers.parquet")
    write_parquet(result.order_headers, f"{out}/order_headers.parquet")
    write_parquet(result.replaced, f"{out}/replaced")
    return result.merged


def nightly_store_run(spark: SparkSession, source: str, output: str | None = None, feeds: str | None = None) -> DataFrame:
    """Apply the request log, merge duplicate customers and publish the lists; returns the dashboard of each state.

    One row for each ``state``: 'start', 'replayed' and 'merged'. Under ``output``, ``store`` holds the five tables
    as they stand in the end, ``lists`` the three published lists, and ``outcomes``, ``rejected`` and ``replaced`` tell
    what became of each request and customer record. Only the two tables that the merge changes are written twice.
    """
    out = _out(spark, output, "nightly_store_run")
    start = load_store(spark, source)
    replayed = replay.replay_request_log(start, *[
        load(spark, feeds or source, f"{feed}_requests", keep_extra=False) for feed in replay.FEED_ORDER])
    changing, kept = ("customers", "order_headers"), ("products", "order_details", "payments")

    def write_kept() -> None:
        for name in kept:
            write_parquet(getattr(replayed.store, name), table_path(f"{out}/store", name))
        write_parquet(replayed.outcomes, f"{out}/outcomes")
        write_parquet(replayed.rejected, f"{out}/rejected")

    def write_merged() -> None:
        for name in changing:
            write_parquet(getattr(replayed.store, name), table_path(f"{out}/replayed", name))
        merge = identity.merge_duplicate_customers(*[load(spark, f"{out}/replayed", name) for name in changing])
        write_parquet(merge.replaced, f"{out}/replaced")
        for name in changing:
            write_parquet(getattr(merge, name), table_path(f"{out}/store", name))

    run_together(spark, write_merged, write_kept)
    merged = load_store(spark, f"{out}/store")
    replayed_store = merged.replace(**{name: load(spark, f"{out}/replayed", name) for name in changing})

    def write_dashboard() -> None:
        states = [orders.dashboard_refresh(store).select(F.lit(state).alias("state"), "*")
                  for state, store in (("start", start), ("replayed", replayed_store), ("merged", merged))]
        write_parquet(reduce(DataFrame.union, states), f"{out}/dashboard")

    run_together(
        spark, lambda: write_parquet(orders.order_summary(merged), f"{out}/lists/order_summary"), write_dashboard,
        lambda: write_parquet(listings.customers_newest_first(merged.customers), f"{out}/lists/customers_newest_first"),
        lambda: write_parquet(listings.products_by_price(merged.products), f"{out}/lists/products_by_price"))
    return spark.read.parquet(f"{out}/dashboard")


def write_store_changes(found: changes.StoreChanges, out: str) -> DataFrame:
    """Write the summary and, for each table, its ``removed`` and ``added`` rows under ``out``; returns the summary."""
    write_parquet(found.summary, f"{out}/summary")
    for name in STORE_TABLES:
        write_parquet(found.removed[name], f"{out}/removed/{name}")
        write_parquet(found.added[name], f"{out}/added/{name}")
    return found.summary.sparkSession.read.parquet(f"{out}/summary")


def store_changes(spark: SparkSession, source: str, new: str, output: str | None = None) -> DataFrame:
    """Compare the store in folder ``source`` with its later state in folder ``new``: rows removed and added by id."""
    found = changes.store_changes(load_store(spark, source), load_store(spark, new))
    return write_store_changes(found, _out(spark, output, "store_changes"))


def recompute_order_totals(spark: SparkSession, source: str, chosen=None, output: str | None = None) -> DataFrame:
    """Writes the repaired ``order_headers`` and ``changes``; returns the changes."""
    out = _out(spark, output, "recompute_order_totals")
    changes, updated = maintenance.recompute_order_totals(
        load(spark, source, "order_headers", keep_extra=True), load(spark, source, "order_details"), chosen)
    write_parquet(updated, f"{out}/order_headers")
    write_parquet(changes, f"{out}/changes")
    return spark.read.parquet(f"{out}/changes")


def mark_orders_paid(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Writes the updated ``order_headers`` and ``changes``; returns the changes."""
    out = _out(spark, output, "mark_orders_paid")
    changes, updated = maintenance.mark_orders_paid(
        load(spark, source, "order_headers", keep_extra=True), load(spark, source, "payments"))
    write_parquet(updated, f"{out}/order_headers")
    write_parquet(changes, f"{out}/changes")
    return spark.read.parquet(f"{out}/changes")


def store_order_summary(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Write an order summary that ``refresh_order_summary`` can keep up to date, under ``output`` as ``summary``."""
    out = _out(spark, output, "stored_order_summary")
    write_parquet(maintenance.order_summary_to_store(_store(spark, source)), f"{out}/summary")
    return spark.read.parquet(f"{out}/summary").select(*orders.SUMMARY_COLUMNS, "position")


def refresh_order_summary(spark: SparkSession, source: str, stored_summary: str, output: str | None = None) -> DataFrame:
    """Refresh the summary stored at ``stored_summary``; writes ``summary`` and ``changes`` under ``output``.

    ``store_order_summary`` makes the first one; each written ``summary`` can be refreshed again.
    """
    out = _out(spark, output, "order_summary_refresh")
    refreshed, changes = maintenance.refresh_order_summary(_store(spark, source), spark.read.parquet(stored_summary))
    write_parquet(refreshed, f"{out}/summary")
    write_parquet(changes, f"{out}/changes")
    return spark.read.parquet(f"{out}/summary").select(*orders.SUMMARY_COLUMNS, "position")


def snapshot_tables(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Copy the five store tables with their fixed schemas; returns rows read per table.

    Nothing is cleaned or deduplicated: repeated rows, NULLs and extra columns are
    copied as read. Row counts come from the written copies.
    """
    out = _out(spark, output, "snapshot_tables")
    counts = []
    for name in STORE_TABLES:
        write_parquet(load(spark, source, name, keep_extra=True), f"{out}/{name}")
        copy = spark.read.parquet(f"{out}/{name}")
        counts.append(copy.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count"))
    return reduce(DataFrame.unionByName, counts)


def pseudonymised_store(spark: SparkSession, source: str, secret: str | None = None, output: str | None = None) -> DataFrame:
    """Copy all nine tables without names and contacts; returns the new customers.

    The tables are written as ``<table>.parquet`` under ``output``, so the copy can be used as a source folder. The
    same ``secret`` gives the same tokens. Without one a random secret is drawn and forgotten.
    """
    out, secret = _out(spark, output, "pseudonymised_store"), secret or secrets.token_hex(32)
    for name in STORE_TABLES + FEEDS:
        table = load(spark, source, name)
        if name == "customers":
            table = pseudonyms.pseudonymised_customers(table, secret)
        elif name == "signup_requests":
            table = pseudonyms.pseudonymised_signups(table, secret)
        write_parquet(table, f"{out}/{name}.parquet")
    return load(spark, out, "customers")


def order_summary_export(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Write the admin order list as JSON Lines under ``output``; returns the exported rows."""
    out = _out(spark, output, "order_summary_export")
    summary = orders.order_summary(_store(spark, source))
    export_json_lines(summary, out)
    return read_json_lines(spark, out, summary.schema)


# ---------------------------------------------------------------- streams

def _run_stream(query) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream failed: {error}")


def checkout_stream(spark: SparkSession, source: str, output: str | None = None,
                    checkpoint: str | None = None, files_per_batch: int | None = None,
                    continuous: bool = False) -> DataFrame:
    """Run the streaming checkout over the purchase feed and return its receipts.

    The job ends when the feed is drained. With ``continuous`` it goes on taking new requests until its query is
    stopped, and a restart with the same ``output`` and ``checkpoint`` resumes it.
    """
    out = _out(spark, output, "checkout_stream")
    ckpt = checkpoint or f"{out}/_checkpoint"
    _run_stream(start_checkout_stream(spark, table_path(source, "purchase_requests"), _store(spark, source),
                                      ckpt, out, files_per_batch, available_now=not continuous))
    receipts = BatchLedger(spark, out).read("receipts")
    return receipts if receipts is not None else spark.createDataFrame([], "request_id bigint, order_id bigint, reason string")


def signup_stream(spark: SparkSession, source: str, output: str | None = None,
                  checkpoint: str | None = None, files_per_batch: int | None = None,
                  continuous: bool = False) -> DataFrame:
    """Run the streaming sign-up over the sign-up feed and return its outcomes.

    The job ends when the feed is drained. With ``continuous`` it goes on taking new requests until its query is
    stopped, and a restart with the same ``output`` and ``checkpoint`` resumes it.
    """
    out = _out(spark, output, "signup_stream")
    ckpt = checkpoint or f"{out}/_checkpoint"
    _run_stream(start_signup_stream(spark, table_path(source, "signup_requests"), load(spark, source, "customers"),
                                    ckpt, out, files_per_batch, available_now=not continuous))
    receipts = BatchLedger(spark, out).read("receipts")
    return receipts if receipts is not None else spark.createDataFrame([], "request_id bigint, customer_id bigint, reason string")


def dashboard_stream(spark: SparkSession, source: str, output: str | None = None, checkpoint: str | None = None,
                     files_per_batch: int | None = None, continuous: bool = False) -> DataFrame:
    """Keep the dashboard's figures current while customers, orders and lines arrive; returns the latest figures.

    The job ends when all files are read. With ``continuous`` it goes on until its query is stopped, and a restart with
    the same ``output`` and ``checkpoint`` resumes it.
    """
    out = _out(spark, output, "dashboard_stream")
    tables = {name: table_path(source, name) for name in ("customers", "order_headers", "order_details")}
    _run_stream(start_dashboard_stream(spark, tables, load(spark, source, "products", keep_extra=False),
                                       checkpoint or f"{out}/_checkpoint", out, files_per_batch, available_now=not continuous))
    return latest_figures(spark, out)


def purchase_window_counts_stream(spark: SparkSession, source: str, output: str | None = None,
                                  checkpoint: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Run the ten-minute purchase monitor over the feed; returns the final count per window."""
    out = _out(spark, output, "purchase_window_counts")
    ckpt = checkpoint or f"{out}/_checkpoint"
    _run_stream(start_purchase_window_counts(spark, table_path(source, "purchase_requests"), ckpt, out, files_per_batch))
    counts = latest_window_counts(BatchLedger(spark, out))
    return counts if counts is not None else spark.createDataFrame(
        [], "window_start timestamp_ntz, requests bigint, amount decimal(38,2)")


def late_purchase_requests(spark: SparkSession, source: str, output: str | None = None,
                           checkpoint: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Run the late-request quarantine over the purchase feed; returns the quarantined requests."""
    out = _out(spark, output, "late_purchase_requests")
    ckpt = checkpoint or f"{out}/_checkpoint"
    _run_stream(start_late_request_quarantine(spark, table_path(source, "purchase_requests"), ckpt, out, files_per_batch))
    late = BatchLedger(spark, out).read("quarantine")
    return late if late is not None else spark.createDataFrame(
        [], "request_id bigint, requested_at timestamp_ntz, received_at timestamp_ntz, delay_seconds bigint")


def main(argv: list[str]) -> int:
    """Run job ``argv[1]`` over the tables in folder ``argv[2]`` and show its first rows.

    Further arguments are ``key=value`` parameters of the job (Python literals, or
    plain text), e.g. ``term=kestral``, ``k=5``, ``ids=[1,2]`` or ``output=/data/out``.
    """
    if len(argv) < 3:
        print("usage: python -m kassaflow.jobs NAME SOURCE [key=value ...]", file=sys.stderr)
        return 2
    name, source = argv[1], argv[2]
    params = {}
    for arg in argv[3:]:
        key, _, text = arg.partition("=")
        try:
            params[key] = ast.literal_eval(text)
        except (ValueError, SyntaxError):
            params[key] = text
    spark = SparkSession.builder.appName(f"kassaflow-{name}").getOrCreate()
    df = globals()[name](spark, source, **params)
    df.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv))
