"""Small made-up corpora for the tests: random words, copies, empty and odd texts."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ODD_TEXTS = [None, "", " \n\t ", "one", "a b c", "ÀÉ İK 日本語　テキスト", "tab\tand\x0bvt\x1c end", "x" * 5000,
             "it's <|endoftext|> here", "don't  stop\r\n\r\n   now 12345   é 🙂🙂"]


def words(rng: random.Random, n: int, vocabulary: int = 400) -> list[str]:
    return [f"w{int(vocabulary * rng.random() ** 2)}" for _ in range(n)]


def documents(spark: SparkSession, texts: list) -> DataFrame:
    return spark.createDataFrame([(i, t, "en", "made up", len(t) if t else 0) for i, t in enumerate(texts)], SCHEMA)
