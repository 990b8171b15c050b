"""Token counts through a cache keyed by content digest and tokenizer version.

The cache is a Parquet table ``content_key, tokenizer_key, n_tokens``. A run digests every text, looks the
digests up, encodes each missing content once however many documents share it, appends the new counts, and
joins the counts back to the documents.
"""

from __future__ import annotations

import hashlib
import uuid
from functools import lru_cache

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kassaflow.llm.arrow import slices
from kassaflow.operators.sequence import checkpoint_folder, materialize

CACHE_SCHEMA = "content_key binary, tokenizer_key string, n_tokens long"
MEMO_WORDS = 500_000


def content_key() -> Column:
    """Digest of the text with each run of ASCII white space as one space; null counts as empty.

    The tokenizer drops white space, so texts with equal keys have equal counts.
    """
    return F.unhex(F.sha2(F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\t-\r ]+", " ")), 256))


class WordCounter:
    """Token counts of texts whose tokenizer never joins words across white space.

    The library encodes each distinct word once; special strings inside a word are left to it.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.memo: dict[bytes, int] = {}

    def count(self, text: str | None) -> int:
        words = (text or "").encode().split()
        new = list({w for w in words if w not in self.memo})
        if new:
            if len(self.memo) + len(new) > MEMO_WORDS:
                self.memo, new = {}, list(set(words))
            coded = self.tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)
            self.memo.update(zip(new, map(len, coded)))
        return sum(map(self.memo.__getitem__, words))


@lru_cache(maxsize=2)
def _counter(definition: str) -> WordCounter:
    """One counter for each Python worker, kept between tasks."""
    return WordCounter(definition)


def read_cache(spark: SparkSession, path: str) -> DataFrame:
    """The cache at ``path``; empty where nothing has been written yet."""
    try:
        return spark.read.schema(CACHE_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE_SCHEMA)


def count_tokens(documents: DataFrame, tokenizer_path: str, cache: str | None = None) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row of ``documents``; new counts are appended to ``cache``.

    ``tokenizer_path`` names a ``tokenizers`` definition that drops white space. Without ``cache`` the run starts
    a new one in the shared checkpoint folder. Null and empty texts have no bytes and no tokens. Repeated rows
    give repeated results. Counts that two runs appended twice are read once.
    """
    spark = documents.sparkSession
    cache = cache or f"{checkpoint_folder(spark).rstrip('/')}/tables/token_counts-{uuid.uuid4().hex}"
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    version = hashlib.sha256(definition.encode()).hexdigest()
    shared = spark.sparkContext.broadcast(definition)

    def stored() -> DataFrame:
        """Written before it is joined, so that Spark can split the join at a text that many documents share."""
        return materialize(read_cache(spark, cache).where(F.col("tokenizer_key") == version)
                           .groupBy("content_key").agg(F.max("n_tokens").alias("n_tokens")), "known_counts")

    def encode(batches):
        counter = _counter(shared.value)
        for part in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [part.column("content_key"), pa.array(map(counter.count, part.column("text").to_pylist()), pa.int64())],
                names=["content_key", "n_tokens"])

    keyed = materialize(documents.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        content_key().alias("content_key")), "content_keys")
    # One document stands for each missing content. Only ids and digests are grouped; its text is fetched by id.
    missing = (keyed.join(stored(), "content_key", "left_anti")
               .groupBy("content_key").agg(F.min("doc_id").alias("id")))
    texts = documents.select("doc_id", "text").join(
        missing.select("id").distinct(), F.col("doc_id").eqNullSafe(F.col("id")), "left_semi")
    (texts.select(content_key().alias("content_key"), "text")
     .mapInArrow(encode, "content_key binary, n_tokens long")
     .select("content_key", F.lit(version).alias("tokenizer_key"), "n_tokens")
     .write.mode("append").parquet(cache))
    return keyed.join(stored(), "content_key").select("doc_id", "n_bytes", "n_tokens")
