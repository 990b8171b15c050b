"""Turns raw documents into encoded training data, one written stage after another.

``STAGES`` lists (name, function). Each function takes ``(spark, docs, folder)`` and returns a DataFrame that is
written as Parquet and read back as the next stage's ``docs``, so a lost executor or a failed stage never costs
an earlier one. All but the last stage return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kassaflow.llm.byte_bpe import encode_documents
from kassaflow.llm.decontamination import remove_passages
from kassaflow.llm.jobs import id_remainder, read, tokenizer_file
from kassaflow.llm.near_duplicates import keep_one_of_each_group
from kassaflow.llm.toxicity import fit_toxicity, score_toxicity
from kassaflow.operators.sequence import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labels outside the held-out fold, takes for clean."""
    model = fit_toxicity(docs, read(spark, folder, "labels").where(id_remainder(5) != 0))
    return score_toxicity(docs, model).where("toxicity < 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_of_each_group(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that also stand in benchmark items."""
    return remove_passages(docs, read(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document."""
    return encode_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", cut_benchmark_passages),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``; returns the encoded documents."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
