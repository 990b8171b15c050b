"""Streamed dashboard figures equal those of the batch job after every micro-batch, also across a restart."""

import os
import shutil

import pyarrow.parquet as pq

from kassaflow import jobs
from kassaflow.plans.orders import dashboard_refresh
from kassaflow.sources.store import SCHEMAS, load_store
from kassaflow.streaming.dashboard import FIGURES, dashboard_batch_writer, latest_figures
from kassaflow.streaming.ledger import BatchLedger
from tests.compare import data_dir
from tests.test_streams import split_feed

STREAMED = ("customers", "order_headers", "order_details")


def test_figures_after_every_batch_and_a_restart(spark, scratch):
    source, folder, out = data_dir("odd"), os.path.join(scratch, "store"), os.path.join(scratch, "out")
    parts = {name: split_feed(os.path.join(source, f"{name}.parquet"), os.path.join(scratch, "later", name), 3) for name in STREAMED}
    for name in STREAMED:
        os.makedirs(os.path.join(folder, f"{name}.parquet"))
    shutil.copy(os.path.join(source, "products.parquet"), folder)
    store = load_store(spark, source)
    expected = []
    for stop in (1, 3):
        for name in STREAMED:
            for path in parts[name][len(expected):stop]:
                shutil.copy2(path, os.path.join(folder, f"{name}.parquet"))
        for count in range(len(expected) + 1, stop + 1):
            so_far = {name: spark.read.schema(SCHEMAS[name]).parquet(*parts[name][:count]) for name in STREAMED}
            expected.append(tuple(dashboard_refresh(store.replace(**so_far)).first()))
        last = jobs.dashboard_stream(spark, folder, out, files_per_batch=1)
        assert last.columns == FIGURES and [tuple(r) for r in last.collect()] == [expected[-1]]
    ledger = BatchLedger(spark, out)
    assert [tuple(ledger.read_batch("figures", i).first()) for i in sorted(ledger.committed())] == expected
    assert expected[-1] == tuple(dashboard_refresh(store).first())


def test_replayed_batch_counts_nothing_twice(spark, scratch):
    ledger = BatchLedger(spark, scratch)
    batch = spark.createDataFrame([(1, None, None, None, None, None, None), (None, None, None, None, None, 10, 1)],
                                  "clients_count long, orders_count long, total_revenue decimal(38,2), new_count long, "
                                  "paid_count long, product_id long, lines long")
    products = spark.createDataFrame([(10, "Cable")], "product_id long, name string")
    process = dashboard_batch_writer(products, ledger)
    for batch_id in (0, 0, 1, 1):
        process(batch, batch_id)
    assert tuple(latest_figures(spark, scratch).first()) == (2, 0, None, "Cable", 0, 0)


def test_before_any_row(spark, scratch):
    assert tuple(latest_figures(spark, os.path.join(scratch, "nothing")).first()) == (0, 0, None, None, 0, 0)
