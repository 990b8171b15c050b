"""The matching rule over two records, its measured quality, and the model of staff verdicts."""

import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from kassaflow import jobs
from kassaflow.plans.identity import fuzzy_customer_matches, records_match, with_match
from kassaflow.plans.matching import FIELDS, SAME_PERSON, changed_copies, duplicate_review_scores, pair_features
from kassaflow.sources.store import CUSTOMERS, load
from tests.compare import data_dir

# Made-up people: (first, last) of two records with a common phone, and whether one typo at most parts the names.
PAIRS = [(("Анна", "Ким"), ("Kim", "Anna"), True), (("Timur", "Alimov"), ("Timur", "Alimo"), True),
         (("Timur", "Alimov"), ("Timur", "Lamiov"), False), (("Dana", "Orlova"), ("Dana", "Orolva"), True),
         (("Dana", "Orlova"), ("Danu", "Orlava"), False), (("", None), ("", None), False), (("Li", "Wu"), ("Li", "Vu"), True)]


def test_rule_over_two_records_equals_the_matching_of_a_table(spark):
    rows = [(2 * i + side, *names, f"x{i}", f"8701{i:07d}", None) for i, pair in enumerate(PAIRS) for side, names in enumerate(pair[:2])]
    joined = {r.match_id for r in fuzzy_customer_matches(spark.createDataFrame(rows, CUSTOMERS)).collect()}
    pairs = spark.createDataFrame([(i, tuple(rows[2 * i][1:5]), tuple(rows[2 * i + 1][1:5])) for i in range(len(PAIRS))],
                                  "i int, a struct<first_name string, last_name string, email string, phone string>,"
                                  "b struct<first_name string, last_name string, email string, phone string>")
    got = {r.i: r.m for r in pairs.select("i", records_match(F.col("a"), F.col("b")).alias("m")).collect()}
    assert got == {i: same for i, (_, _, same) in enumerate(PAIRS)}
    assert joined == {2 * i for i, same in got.items() if same}


def test_copies_change_only_what_their_kind_says(spark):
    people = load(spark, data_dir("odd"), "customers")
    copies = changed_copies(people).collect()
    known = {c: {r[0] for r in people.select(c).collect()} for c in FIELDS}
    changed = {"swapped": {"first_name", "last_name"}, "typo": {"last_name"}, "script": {"first_name", "last_name"},
               "new_phone": {"phone"}, "new_email": {"email"}, "namesake": {"email", "phone"}, "relative": {"first_name"}}
    for kind, one, other in copies:
        assert {c for c in FIELDS if one[c] != other[c]} <= changed[kind]
        if kind == "typo":
            assert len(other.last_name) == len(one.last_name) - any(c.isalpha() for c in one.last_name)
        if kind in ("new_phone", "new_email", "namesake"):
            assert all(other[c] not in known[c] for c in changed[kind])


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_quality_adds_up(spark, sf):
    rows = jobs.customer_match_quality(spark, data_dir(sf)).collect()
    assert {r.kind: r.same_person for r in rows} == SAME_PERSON and len({r.pairs for r in rows}) == 1
    same, other = (sum(r.matched for r in rows if r.same_person == s) for s in (True, False))
    assert {(r.precision, r.recall) for r in rows} == {(same / (same + other), same / (5 * rows[0].pairs))}
    assert same / (same + other) > 0.95 and same / (5 * rows[0].pairs) > 0.8


def test_quality_without_customers(spark, scratch):
    spark.createDataFrame([], CUSTOMERS).write.parquet(f"{scratch}/customers.parquet")
    rows = jobs.customer_match_quality(spark, scratch).collect()
    assert len(rows) == 7 and {(r.pairs, r.matched, r.precision, r.recall) for r in rows} == {(0, 0, None, None)}


def test_learned_chances_beat_the_rule(spark, scratch):
    out = os.path.join(scratch, "review")
    scores = jobs.duplicate_review_scores(spark, data_dir("sf0.01"), out)
    pairs = load(spark, data_dir("sf0.01"), "reviewed_pairs")
    assert scores.count() == pairs.count() and scores.where("chance is null or rule_matches is null").count() == 0
    quality = {r.method: r for r in spark.read.parquet(f"{out}/quality").collect()}
    assert quality["learned"].wrong <= 0.75 * quality["rule"].wrong
    turned = pairs.select("pair_id", *[F.col(f"{c}_{a}").alias(f"{c}_{b}") for a, b in ("ab", "ba") for c in FIELDS], "same_person")
    model = PipelineModel.load(f"{out}/model")
    chances = [{r.pair_id: round(r.probability[1], 9) for r in model.transform(pair_features(p)).collect()} for p in (pairs, turned)]
    assert chances[0] == chances[1]


def test_undecided_pairs_only(spark):
    pairs = load(spark, data_dir("sf0.001"), "reviewed_pairs").withColumn("same_person", F.lit(None).cast("boolean"))
    scores, model = duplicate_review_scores(pairs)
    assert model is None and {r.chance for r in scores.collect()} == {0.5}


def test_keys_of_a_pair_are_made_once(spark):
    record = "struct<first_name: string, last_name: string, email: string, phone: string>"
    pairs = spark.createDataFrame([(("Ann", "Bell", "a@x.example", "1"), ("Bell", "Anm", "a@x.example", None)),
                                   (("Ann", "Bell", "a@x.example", "1"), ("Carl", "Bell", "a@x.example", "1")),
                                   ((None, None, "a@x.example", "1"), (None, None, "a@x.example", "1"))],
                                  f"one {record}, other {record}")
    tested = with_match(pairs, "one", "other", "match")
    assert [r.match for r in tested.collect()] == [True, False, False]
    assert tested._jdf.queryExecution().optimizedPlan().toString().count("translate(") == 6  # three texts of each record
