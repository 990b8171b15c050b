"""Joins on a text or group that half of all documents share are split over tasks."""

import os

from pyspark.sql import functions as F

from kassaflow.llm.near_duplicates import near_duplicate_groups
from kassaflow.llm.token_counts import count_tokens
from tests.test_skew import ROWS, final_plan, low_thresholds, written

__all__ = ["low_thresholds"]


def half_copies(spark, scratch):
    text = F.when(F.col("id") % 2 == 0, "the same text").otherwise(F.concat(F.lit("text "), F.col("id")))
    return written(spark, spark.range(ROWS).select(F.col("id").alias("doc_id"), text.alias("text")), f"{scratch}/documents")


def test_token_counts_split_a_hot_text(spark, scratch, low_thresholds):
    counts = count_tokens(half_copies(spark, scratch), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert "SortMergeJoin(skew=true)" in final_plan(counts)


def test_near_duplicates_split_a_hot_group(spark, scratch, low_thresholds):
    assert "SortMergeJoin(skew=true)" in final_plan(near_duplicate_groups(half_copies(spark, scratch)))
