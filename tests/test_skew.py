"""Joins on a hot key are split over tasks: half of all rows here share one key."""

import pytest
from pyspark.sql import functions as F

from kassaflow.operators import components
from kassaflow.plans import identity, intake

# Small file parts, so that a hot key's rows come from several tasks, as they do in large tables.
SETTINGS = {
    "parquet.block.size": "16384",
    "parquet.page.size": "4096",
    "spark.sql.files.maxPartitionBytes": "16k",
    "spark.sql.files.openCostInBytes": "1k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}
ROWS = 40_000


@pytest.fixture()
def low_thresholds(spark):
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def written(spark, df, folder):
    df.repartition(8).write.parquet(folder)
    return spark.read.parquet(folder)


def test_checkout_checks_split_a_hot_customer(spark, scratch, low_thresholds):
    ids = spark.range(ROWS)
    customers = written(spark, ids.select(F.col("id").alias("customer_id")), f"{scratch}/customers")
    products = written(spark, ids.select(F.col("id").alias("product_id")), f"{scratch}/products")
    purchases = written(spark, ids.select(
        F.col("id").alias("request_id"), F.when(F.col("id") % 2 == 0, 1).otherwise(F.col("id")).alias("customer_id"),
        F.col("id").alias("product_id"), F.lit("Cash").alias("method"), F.lit(1).cast("decimal(18,2)").alias("price"),
        F.lit(None).cast("string").alias("reason")), f"{scratch}/purchases")
    assert "SortMergeJoin(skew=true)" in final_plan(intake.validate_decoded_purchases(purchases, customers, products))


def test_components_split_a_hot_contact_and_a_large_cluster(spark, scratch, low_thresholds, monkeypatch):
    plans = {}
    write = components.materialize

    def recorded(df, label="stage"):
        plans.setdefault(label, []).append(final_plan(df))
        return write(df, label)

    monkeypatch.setattr(components, "materialize", recorded)
    records = spark.range(ROWS)
    edges = written(spark, records.select("id", F.when(F.col("id") % 2 == 0, "hot").otherwise(
        F.floor(F.col("id") / 4).cast("string")).alias("key")), f"{scratch}/edges")
    found = components.connected_components(records, edges)
    # Offers of key labels to records, then each record's look at its label's label.
    assert any("SortMergeJoin(skew=true)" in p for p in plans["proposed"])
    assert any("SortMergeJoin(skew=true)" in p for p in plans["labels"][1:])
    assert "SortMergeJoin(skew=true)" in final_plan(identity._with_sizes(found))


class Planned(Exception):
    """Carries the plan of a table that a job was about to write."""


def test_fuzzy_matching_splits_a_hot_contact(spark, scratch, low_thresholds, monkeypatch):
    write = identity.materialize

    def stop_at_join(df, label="stage"):
        if label == "shared_contacts":
            raise Planned(final_plan(df))
        return write(df, label)

    monkeypatch.setattr(identity, "materialize", stop_at_join)
    # Made-up people: half of them share one phone.
    people = written(spark, spark.range(ROWS).select(
        F.col("id").alias("customer_id"), F.lit("A").alias("first_name"), F.md5(F.col("id").cast("string")).alias("last_name"),
        F.lit(None).cast("string").alias("email"),
        F.when(F.col("id") % 2 == 0, "7010000000").otherwise((7020000000 + F.floor(F.col("id") / 4)).cast("string")).alias("phone")),
        f"{scratch}/people")
    with pytest.raises(Planned, match=r"SortMergeJoin\(skew=true\)"):
        identity.fuzzy_customer_matches(people)
