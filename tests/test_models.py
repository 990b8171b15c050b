"""Customer models: structural checks, held-out hit rate and held-out ranking quality."""

import collections
import itertools
import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Window
from pyspark.sql import functions as F

from kassaflow.plans import models
from kassaflow.sources.store import load_store
from tests.compare import data_dir


@pytest.fixture(scope="module")
def store(spark):
    return load_store(spark, data_dir("sf0.01"))


def test_segments_are_ordered_by_spend(store):
    seg = models.customer_segments(store.customers, store.order_headers)
    rows = seg.groupBy("segment").agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("spend").cast("double")).alias("m")) \
        .orderBy("segment").collect()
    assert [r.segment for r in rows] == list(range(models.SEGMENTS))
    assert all(a.m < b.m for a, b in zip(rows, rows[1:]))
    assert seg.count() == store.customers.count() == seg.select("customer_id").distinct().count()


def best_sellers(bought, k=10):
    """The ``k`` products with most buyers that each buyer lacks, by a plain loop."""
    have = collections.defaultdict(set)
    for customer, product in bought:
        have[customer].add(product)
    sold = collections.Counter(product for products in have.values() for product in products)
    ranked = sorted(sold, key=lambda p: (-sold[p], p))
    return {(c, p) for c, own in have.items() for p in itertools.islice((p for p in ranked if p not in own), k)}


def pairs(df):
    return {(r.customer_id, r.product_id) for r in df.select("customer_id", "product_id").collect()}


def test_recommendations_are_unbought_and_keep_up_with_best_sellers(store):
    orders = store.order_headers.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    w = Window.partitionBy("customer_id").orderBy(F.col("order_date").desc(), F.col("order_id").desc())
    latest = orders.withColumn("__r", F.row_number().over(w)).where("__r = 1").select("order_id", "customer_id")
    train_orders = store.order_headers.join(latest.select("order_id"), "order_id", "left_anti")
    recs = models.product_recommendations(train_orders, store.order_details, store.products, k=10).collect()

    bought = pairs(models.purchase_counts(train_orders, store.order_details, store.products))
    found = {(r.customer_id, r.product_id) for r in recs}
    assert len(found) == len(recs) and not found & bought
    ranks = collections.defaultdict(list)
    for r in recs:
        ranks[r.customer_id].append(r["rank"])
    sold, own = len({p for _, p in bought}), collections.Counter(c for c, _ in bought)
    assert all(sorted(ranks[c]) == list(range(1, min(10, sold - n) + 1)) for c, n in own.items())

    # These orders follow little but popularity, so the list of best sellers is the mark to reach.
    held = pairs(latest.join(store.order_details, "order_id")) - bought
    assert len(held & found) >= 0.98 * len(held & best_sellers(bought)) > 0


def test_recommendations_follow_tastes(spark):
    # Made-up shop: each buyer takes products of one half of the catalogue only.
    rng = random.Random(5)
    bought = {(c, (c % 2) * 30 + rng.randrange(30)) for c in range(800) for _ in range(12)}
    held = {x for x in bought if rng.random() < 0.2}
    left = sorted(bought - held)
    headers = spark.createDataFrame([(c, c) for c in range(800)], "order_id long, customer_id long")
    lines = spark.createDataFrame(left, "order_id long, product_id long")
    products = spark.createDataFrame([(p, f"product {p}") for p in range(60)], "product_id long, name string")
    found = pairs(models.product_recommendations(headers, lines, products))
    assert len(held & found) > 1.5 * len(held & best_sellers(left))
    assert models.product_recommendations(headers.limit(0), lines, products).count() == 0
    few = products.where("product_id < 3")  # fewer products than places
    assert models.product_recommendations(headers, lines, few).groupBy("customer_id").count().where("count > 2").count() == 0


def test_repeat_model_ranks_held_out_customers(spark, store):
    orders = store.order_headers.where(F.col("order_date").isNotNull())
    latest = orders.agg(F.max("order_date")).scalar()
    train = models.repeat_purchase_training_set(store.customers, store.order_headers, store.payments,
                                                latest - F.expr("INTERVAL 180 DAYS"))
    test = models.repeat_purchase_training_set(store.customers, store.order_headers, store.payments,
                                               latest - F.expr("INTERVAL 90 DAYS"))
    model = models.fit_repeat_purchase(train)
    scored = model.transform(test).withColumn("p", vector_to_array("probability").getItem(1))
    auc = BinaryClassificationEvaluator(rawPredictionCol="p", labelCol="label").evaluate(scored)
    assert auc > 0.65
    out = models.repeat_purchase_model(store.customers, store.order_headers, store.payments)
    assert out.count() == store.customers.count()
    assert out.where((F.col("probability") < 0) | (F.col("probability") > 1) | F.col("probability").isNull()).count() == 0


def test_segments_are_reproducible(store):
    a = models.customer_segments(store.customers, store.order_headers).select("customer_id", "segment")
    b = models.customer_segments(store.customers, store.order_headers).select("customer_id", "segment")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
