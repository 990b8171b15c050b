"""Customer models trained with Spark ML: spending segments, product recommendations and
repeat-purchase chances.

Features are per-customer aggregates computed with grouped aggregates (one row per
customer), and the estimators are Spark ML's distributed ones (k-means||, ALS,
logistic regression), so training scales with the number of customers, not with
one machine.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer, StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kassaflow.functions.time import days_between
from kassaflow.operators.sequence import assign_ids, materialize, with_position

SEGMENTS = 4
SEED = 7
PRIOR_BUYERS = 1000


def _days(later, earlier):
    return days_between(earlier, later)


def rfm_features(customers: DataFrame, order_headers: DataFrame, as_of=None) -> DataFrame:
    """``customer_id, recency_days, orders, spend`` per customer, as of the latest order date.

    Recency counts days since the customer's last order; a customer without orders
    gets the days since registration (or since the first order date in the data).
    """
    dated = order_headers.where(F.col("customer_id").isNotNull())
    as_of = as_of if as_of is not None else dated.agg(F.max("order_date")).scalar()
    first_seen = dated.agg(F.min("order_date")).scalar()
    per = dated.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("spend"), F.max("order_date").alias("last"))
    joined = customers.select("customer_id", "created_at").join(per, "customer_id", "left")
    since = F.coalesce(F.col("last"), F.col("created_at"), first_seen)
    return joined.select(
        "customer_id",
        F.greatest(_days(as_of, since), F.lit(0.0)).alias("recency_days"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("spend", F.lit(0)).cast("decimal(38,2)").alias("spend"))


def customer_segments(customers: DataFrame, order_headers: DataFrame, k: int = SEGMENTS, seed: int = SEED) -> DataFrame:
    """Cluster customers by recency, frequency and spend with k-means.

    Features are log-scaled and standardised. Returns ``customer_id, recency_days,
    orders, spend, segment``, where segments are numbered 0..k-1 in increasing order
    of their customers' mean spend, so the numbering is stable and meaningful.
    """
    features = materialize(rfm_features(customers, order_headers), "rfm")
    prepared = features.select(
        "*",
        F.log1p("recency_days").alias("__r"),
        F.log1p(F.col("orders").cast("double")).alias("__f"),
        F.log1p(F.greatest(F.col("spend").cast("double"), F.lit(0.0))).alias("__m"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["__r", "__f", "__m"], outputCol="__raw"),
        StandardScaler(inputCol="__raw", outputCol="__x", withMean=True, withStd=True),
        KMeans(featuresCol="__x", predictionCol="__cluster", k=k, seed=seed),
    ])
    assigned = pipeline.fit(prepared).transform(prepared)
    # Rank clusters by mean spend: one row per cluster, so a single-task window is tiny.
    means = assigned.groupBy("__cluster").agg(F.avg(F.col("spend").cast("double")).alias("__mean"))
    ranks = means.select("__cluster", (F.row_number().over(Window.orderBy("__mean", "__cluster")) - 1).alias("segment"))
    return assigned.join(F.broadcast(ranks), "__cluster").select(
        "customer_id", "recency_days", "orders", "spend", F.col("segment").cast("int"))


def purchase_counts(order_headers: DataFrame, order_details: DataFrame, products: DataFrame) -> DataFrame:
    """``customer_id, product_id, lines``: how often each customer bought each known product."""
    buyers = order_headers.where(F.col("customer_id").isNotNull()).select("order_id", "customer_id")
    lines = order_details.where(F.col("product_id").isNotNull()).select("order_id", "product_id")
    known = lines.join(products.select("product_id"), "product_id", "left_semi")
    return known.join(buyers, "order_id").groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("lines"))


def _taste_groups(counts: DataFrame, groups: int, rank: int, seed: int) -> DataFrame:
    """``customer_id, taste``: buyers grouped by what they buy, from 0 to ``groups`` - 1.

    Implicit-feedback ALS gives each buyer a vector, and k-means groups their directions. ALS needs int ids, so
    customers and products are numbered first.
    """
    users = assign_ids(counts.select("customer_id").distinct(), [F.col("customer_id")], 0, "__u")
    items = assign_ids(counts.select("product_id").distinct(), [F.col("product_id")], 0, "__i")
    ratings = materialize(counts.join(users, "customer_id").join(items, "product_id").select(
        F.col("__u").cast("int").alias("__u"), F.col("__i").cast("int").alias("__i"),
        F.col("lines").cast("float").alias("__r")), "ratings")
    model = ALS(userCol="__u", itemCol="__i", ratingCol="__r", implicitPrefs=True, rank=rank, maxIter=10,
                regParam=0.1, alpha=10.0, seed=seed).fit(ratings)
    vectors = materialize(model.userFactors.select(
        F.col("id").cast("bigint").alias("__u"), array_to_vector("features").alias("__raw")), "tastes")
    grouping = Pipeline(stages=[Normalizer(inputCol="__raw", outputCol="__x"),
                                KMeans(featuresCol="__x", predictionCol="taste", k=groups, seed=seed)])
    return grouping.fit(vectors).transform(vectors).join(users, "__u").select("customer_id", "taste")


def product_recommendations(order_headers: DataFrame, order_details: DataFrame, products: DataFrame, k: int = 10,
                            groups: int = 8, rank: int = 16, seed: int = SEED) -> DataFrame:
    """The ``k`` products each buyer is likeliest to buy among those not bought yet.

    Returns ``customer_id, product_id, name, score, rank``. ``score`` is the share of buyers of similar taste who
    bought the product, drawn towards its share among all buyers as if ``PRIOR_BUYERS`` more of them belonged to
    the group. One half of the purchases forms the groups and the other half is counted in them: a group formed
    by chance purchases so shows no preference for them, and without real tastes the best sellers remain.

    Each group has one ranked list of products. A buyer of n products reads its first n + ``k`` places, which hold
    at least ``k`` new ones if the catalogue does, so no buyer is compared with the whole catalogue.
    """
    counts = materialize(purchase_counts(order_headers, order_details, products), "purchases")
    forming = F.pmod(F.xxhash64("customer_id", "product_id"), F.lit(2)) == 0
    shown = counts.where(forming)
    tastes = counts.select("customer_id", F.lit(0).alias("taste")).limit(0) if shown.isEmpty() else _taste_groups(shown, groups, rank, seed)
    # Buyers whose purchases all lie in the counted half are a group of their own.
    buyers = materialize(counts.groupBy("customer_id").agg(F.count(F.lit(1)).alias("__bought")).join(tastes, "customer_id", "left")
                         .withColumn("taste", F.coalesce("taste", F.lit(groups))), "buyers")

    sizes = buyers.groupBy("taste").agg(F.count(F.lit(1)).alias("__size"))
    sold = materialize(counts.where(~forming).join(buyers.select("customer_id", "taste"), "customer_id")
                       .groupBy("taste", "product_id").agg((2 * F.count(F.lit(1))).alias("__n")), "sold")
    overall = counts.groupBy("product_id").agg((F.count(F.lit(1)) / F.greatest(F.lit(buyers.count()), F.lit(1))).alias("__share"))
    every = overall.withColumn("taste", F.explode(F.sequence(F.lit(0), F.lit(groups)))).join(F.broadcast(sizes), "taste")
    scored = every.join(sold, ["taste", "product_id"], "left").select(
        "taste", "product_id",
        ((F.coalesce("__n", F.lit(0)) + PRIOR_BUYERS * F.col("__share")) / (F.col("__size") + PRIOR_BUYERS)).alias("score"))
    placed = with_position(scored, [F.col("taste"), F.col("score").desc(), F.col("product_id")], "__place")
    first = placed.groupBy("taste").agg(F.min("__place").alias("__first"))
    lists = materialize(placed.join(F.broadcast(first), "taste").withColumn(
        "__place", F.col("__place") - F.col("__first") + 1).drop("__first"), "ranked_products")

    wanted = buyers.select("customer_id", "taste", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("__bought") + k)).alias("__place"))
    unseen = wanted.join(lists, ["taste", "__place"]).join(counts, ["customer_id", "product_id"], "left_anti")
    w = Window.partitionBy("customer_id").orderBy("__place")
    top = unseen.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.join(products.select("product_id", "name"), "product_id", "left").select(
        "customer_id", "product_id", "name", "score", F.col("rank").cast("int"))


HORIZON_DAYS = 90


def _history_features(customers: DataFrame, orders: DataFrame, payments: DataFrame, as_of) -> DataFrame:
    """Per-customer features from orders dated at or before ``as_of``."""
    past = orders.where(F.col("order_date") <= as_of)
    paid = payments.select("order_id").distinct().withColumn("__paid", F.lit(1))
    per = past.join(paid, "order_id", "left").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("__n"),
        F.sum(F.col("total_amount").cast("double")).alias("__spend"),
        F.max("order_date").alias("__last"),
        F.min("order_date").alias("__first"),
        F.sum(F.coalesce("__paid", F.lit(0))).alias("__paid_n"),
        F.count_if(F.col("order_date") > as_of - F.expr(f"INTERVAL {HORIZON_DAYS} DAYS")).alias("__recent"))
    joined = customers.select("customer_id", "created_at").join(per, "customer_id", "left")
    n = F.coalesce("__n", F.lit(0)).cast("double")

    def log_days(later, earlier, missing: float) -> F.Column:
        return F.log1p(F.greatest(F.coalesce(_days(later, earlier), F.lit(missing)), F.lit(0.0)))

    return joined.select(
        "customer_id",
        F.log1p(n).alias("f_orders"),
        F.log1p(F.greatest(F.coalesce("__spend", F.lit(0.0)), F.lit(0.0))).alias("f_spend"),
        log_days(as_of, F.col("__last"), 3650.0).alias("f_recency"),
        log_days(as_of, F.col("__first"), 0.0).alias("f_age"),
        log_days(as_of, F.col("created_at"), 0.0).alias("f_tenure"),
        F.when(n > 0, F.col("__paid_n") / n).otherwise(F.lit(0.0)).alias("f_paid_share"),
        F.log1p(F.coalesce("__recent", F.lit(0)).cast("double")).alias("f_recent"))


FEATURES = ["f_orders", "f_spend", "f_recency", "f_age", "f_tenure", "f_paid_share", "f_recent"]


def repeat_purchase_training_set(customers: DataFrame, order_headers: DataFrame, payments: DataFrame,
                                 cutoff) -> DataFrame:
    """Features as of ``cutoff`` and ``label`` = 1 when the customer orders in the following 90 days.

    Only customers registered by ``cutoff``, or at an unknown time, take part.
    """
    orders = order_headers.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    registered = customers.where(F.col("created_at").isNull() | (F.col("created_at") <= cutoff))
    feats = _history_features(registered, orders, payments, cutoff)
    future = (orders.where((F.col("order_date") > cutoff)
                           & (F.col("order_date") <= cutoff + F.expr(f"INTERVAL {HORIZON_DAYS} DAYS")))
              .select("customer_id").distinct().withColumn("label", F.lit(1.0)))
    return feats.join(future, "customer_id", "left").withColumn("label", F.coalesce("label", F.lit(0.0)))


def fit_repeat_purchase(train: DataFrame):
    """Logistic regression over ``FEATURES`` predicting ``label``; returns the fitted pipeline."""
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="__x"),
        LogisticRegression(featuresCol="__x", labelCol="label", maxIter=50, regParam=0.01),
    ])
    return pipeline.fit(train)


def repeat_purchase_model(customers: DataFrame, order_headers: DataFrame, payments: DataFrame) -> DataFrame:
    """Chance that each customer orders again within 90 days of the latest order date.

    Trained on the history up to 90 days before the latest order date, labelled by
    who ordered in the 90 days after it, then applied to every customer's history
    up to the latest date. Returns ``customer_id, probability`` and the features.
    """
    orders = order_headers.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    latest = orders.agg(F.max("order_date")).scalar()
    cutoff = latest - F.expr(f"INTERVAL {HORIZON_DAYS} DAYS")
    train = materialize(repeat_purchase_training_set(customers, order_headers, payments, cutoff), "train")
    model = fit_repeat_purchase(train)
    current = _history_features(customers, orders, payments, latest)
    scored = model.transform(current)
    prob = vector_to_array(F.col("probability")).getItem(1)
    return scored.select("customer_id", prob.alias("probability"), *FEATURES)
