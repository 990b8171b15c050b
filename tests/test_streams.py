"""Streaming jobs equal their batch versions, survive a restart and ignore replays."""

import os
import time
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kassaflow import jobs
from kassaflow.plans import intake
from kassaflow.sources.store import load, load_store
from kassaflow.streaming.intake import checkout_batch_writer, start_checkout_stream, start_signup_stream
from kassaflow.streaming.ledger import BatchLedger
from kassaflow.streaming.monitors import latest_window_counts, start_purchase_window_counts
from tests.compare import data_dir


def split_feed(src: str, dest: str, parts: int) -> list[str]:
    """Copy a feed file into ``parts`` files in file order, a second apart: streams take files by their time."""
    table = pq.read_table(src)
    os.makedirs(dest)
    step = -(-table.num_rows // parts)
    paths = []
    now = time.time()
    for i in range(parts):
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (now + i - parts, now + i - parts))
        paths.append(path)
    return paths


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


def test_checkout_stream_equals_batch_across_restart(spark, folder, scratch):
    feed = os.path.join(scratch, "feed")
    paths = split_feed(os.path.join(folder, "purchase_requests.parquet"), feed, 4)
    # The last two files arrive after the first run: keep them outside the feed folder until then.
    os.makedirs(os.path.join(scratch, "later"))
    hidden = [os.path.join(scratch, "later", os.path.basename(p)) for p in paths[2:]]
    for p, h in zip(paths[2:], hidden):
        os.rename(p, h)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    store = load_store(spark, folder)
    q = start_checkout_stream(spark, feed, store, ckpt, out, files_per_batch=1)
    q.awaitTermination()
    first = BatchLedger(spark, out).read("receipts").count()
    for p, h in zip(paths[2:], hidden):
        os.rename(h, p)
    q = start_checkout_stream(spark, feed, store, ckpt, out, files_per_batch=1)
    q.awaitTermination()
    ledger = BatchLedger(spark, out)
    assert len(ledger.committed()) == 4 and first > 0
    batch = intake.checkout(store, load(spark, folder, "purchase_requests"))
    assert rows(ledger.read("receipts")) == rows(batch.receipts)
    assert rows(ledger.read("order_headers")) == rows(batch.new_orders)
    assert rows(ledger.read("order_details")) == rows(batch.new_lines)
    assert rows(ledger.read("payments")) == rows(batch.new_payments)


def test_replayed_batch_changes_nothing(spark, folder, scratch):
    store = load_store(spark, folder)
    feed = load(spark, folder, "purchase_requests")
    ledger = BatchLedger(spark, os.path.join(scratch, "out"))
    process = checkout_batch_writer(store, ledger)
    process(feed.where(F.col("request_id") <= 200), 0)
    before = rows(ledger.read("receipts"))
    process(feed.where(F.col("request_id") <= 200), 0)
    assert rows(ledger.read("receipts")) == before
    # A later batch redelivering ids already handled adds nothing for them.
    process(feed.where(F.col("request_id") > 150), 1)
    receipts = ledger.read("receipts")
    assert receipts.count() == receipts.select("request_id").distinct().count()
    assert rows(receipts) == rows(intake.checkout(store, feed).receipts)


def test_signup_stream_equals_batch(spark, folder, scratch):
    feed = os.path.join(scratch, "feed")
    split_feed(os.path.join(folder, "signup_requests.parquet"), feed, 3)
    out = os.path.join(scratch, "out")
    customers = load(spark, folder, "customers")
    start_signup_stream(spark, feed, customers, os.path.join(scratch, "ckpt"), out, files_per_batch=1).awaitTermination()
    batch = intake.add_customers(customers, load(spark, folder, "signup_requests"))
    assert rows(BatchLedger(spark, out).read("receipts")) == rows(batch.outcomes)


def test_window_counts_within_late_tolerance(spark, folder, scratch):
    feed = os.path.join(scratch, "feed")
    split_feed(os.path.join(folder, "purchase_requests.parquet"), feed, 3)
    out = os.path.join(scratch, "out")
    start_purchase_window_counts(spark, feed, os.path.join(scratch, "ckpt"), out, files_per_batch=1).awaitTermination()
    got = {r.window_start: (r.requests, r.amount or 0) for r in latest_window_counts(BatchLedger(spark, out)).collect()}
    parsed = jobs.parse_purchase_requests(spark, folder).where(F.col("requested_at").isNotNull())
    # Every request must count unless it is over an hour older than the newest one before it in the file.
    least, most, seen, newest = {}, {}, set(), None
    for r in parsed.orderBy("request_id").collect():
        if r.request_id in seen:
            continue
        seen.add(r.request_id)
        window = r.requested_at.replace(minute=r.requested_at.minute // 10 * 10, second=0, microsecond=0)
        late = newest is not None and newest - r.requested_at > timedelta(hours=1)
        for bound in [most] if late else [most, least]:
            n, amount = bound.get(window, (0, 0))
            bound[window] = (n + 1, amount + (r.price or 0))
        newest = max(newest or r.requested_at, r.requested_at)
    assert least.keys() <= got.keys() <= most.keys()
    for window, values in got.items():
        assert all(low <= v <= high for low, v, high in zip(least.get(window, (0, 0)), values, most[window]))


def test_work_per_batch_does_not_grow(spark, folder, scratch, monkeypatch):
    """Late micro-batches of a stream read no more folders than early ones."""
    store, feed = load_store(spark, folder), load(spark, folder, "purchase_requests")
    ledger = BatchLedger(spark, os.path.join(scratch, "out"))
    process, tried = checkout_batch_writer(store, ledger), []
    monkeypatch.setattr(BatchLedger, "committed", None)  # the list of all batches is for readers only
    look = BatchLedger._read_if_there
    monkeypatch.setattr(BatchLedger, "_read_if_there", lambda *args: tried.append(args[1]) or look(*args))
    counts = []
    for batch in range(6):
        tried.clear()
        process(feed.where(F.col("request_id").between(batch * 10 + 1, batch * 10 + 12)), batch)
        counts.append(len(tried))
    assert len(set(counts[1:])) == 1


def test_late_requests_job(spark, folder):
    late = jobs.late_purchase_requests(spark, folder)
    assert late.count() == late.select("request_id").distinct().count()
    assert late.where(F.col("delay_seconds") <= 3600).count() == 0


def _run_in_two_parts(spark, scratch, feed_src, parts, start, label):
    """Run a stream over the first half of a split feed, then restart it over the whole feed."""
    feed = os.path.join(scratch, f"{label}-feed")
    paths = split_feed(feed_src, feed, parts)
    later = os.path.join(scratch, f"{label}-later")
    os.makedirs(later)
    # The second half arrives after the first run: keep it outside the feed folder until then.
    for p in paths[parts // 2:]:
        os.rename(p, os.path.join(later, os.path.basename(p)))
    out, ckpt = os.path.join(scratch, f"{label}-out"), os.path.join(scratch, f"{label}-ckpt")
    start(spark, feed, ckpt, out, files_per_batch=1).awaitTermination()
    for p in paths[parts // 2:]:
        os.rename(os.path.join(later, os.path.basename(p)), p)
    start(spark, feed, ckpt, out, files_per_batch=1).awaitTermination()
    return out


def _run_whole(spark, scratch, feed_src, parts, start, label):
    feed = os.path.join(scratch, f"{label}-feed")
    split_feed(feed_src, feed, parts)
    out = os.path.join(scratch, f"{label}-out")
    start(spark, feed, os.path.join(scratch, f"{label}-ckpt"), out, files_per_batch=1).awaitTermination()
    return out


def test_window_counts_resume_after_restart(spark, folder, scratch):
    src = os.path.join(folder, "purchase_requests.parquet")
    interrupted = _run_in_two_parts(spark, scratch, src, 4, start_purchase_window_counts, "a")
    whole = _run_whole(spark, scratch, src, 4, start_purchase_window_counts, "b")
    assert rows(latest_window_counts(BatchLedger(spark, interrupted))) == rows(latest_window_counts(BatchLedger(spark, whole)))


def test_late_quarantine_resumes_after_restart(spark, folder, scratch):
    from kassaflow.streaming.monitors import start_late_request_quarantine

    src = os.path.join(folder, "purchase_requests.parquet")
    interrupted = _run_in_two_parts(spark, scratch, src, 4, start_late_request_quarantine, "a")
    got = BatchLedger(spark, interrupted).read("quarantine")
    assert rows(got) == rows(jobs.late_purchase_requests(spark, folder))
    assert got.count() == got.select("request_id").distinct().count()
