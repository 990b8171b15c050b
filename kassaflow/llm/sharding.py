"""Shuffle a corpus into training shards by a two-pass external shuffle, with DataFrame functions only.

Pass one scatters rows uniformly, by a seeded hash, over buckets small enough for one task's memory. Pass two
permutes each bucket in memory (Spark's ``shuffle`` is a Fisher-Yates shuffle) and writes it. The written
table fixes the order: a lost executor never makes two versions of a bucket meet. Buckets laid end to end are
one random order of the corpus, which is cut into shards of equal row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kassaflow.operators.sequence import materialize

SHARDS = 8
SEED = 17
BUCKET_BYTES = 16_000_000


def shuffle_into_shards(documents: DataFrame, shards: int = SHARDS, seed: int = SEED,
                        bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``documents`` with two more columns: ``shard`` (from 0) and ``slot``, the row's gapless place in it (from 0).

    Shards hold equal numbers of rows, at most one apart. Every row stays, repeated rows and null texts too.
    Rows are scattered by their place in the scan, so neither a hot key nor repeated rows fill one bucket.
    The two columns replace columns of the same names.
    """
    documents = documents.drop("shard", "slot")
    total = documents.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[0] or 0
    buckets = total // bucket_bytes + 1
    scattered = documents.select(
        F.struct("*").alias("row"),
        F.pmod(F.xxhash64(F.monotonically_increasing_id(), F.lit(seed)), F.lit(buckets)).alias("bucket"))
    shuffled = materialize(
        scattered.groupBy("bucket").agg(F.shuffle(F.collect_list("row"), seed).alias("rows"))
        .select("bucket", F.posexplode("rows").alias("place", "row")), "shuffled")
    # One row for each bucket, so this window and the join's small side grow with bytes / bucket_bytes.
    sizes = shuffled.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"))
    everything = Window.orderBy("bucket")
    offsets = sizes.select(
        "bucket", (F.sum("size").over(everything) - F.col("size")).alias("offset"),
        F.sum("size").over(everything.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("total"))
    place = F.col("place") + F.col("offset")
    # Shard s takes the places from ceil(s * total / shards) on.
    return (shuffled.join(offsets, "bucket")
            .select("row.*", F.expr(f"cast((place + offset) * {shards} div total as int)").alias("shard"),
                    place.alias("__place"), "total")
            .withColumn("slot", F.expr(f"__place - (shard * total + {shards - 1}) div {shards}"))
            .drop("__place", "total"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the shards as Parquet folders ``shard=0``, ``shard=1`` and so on, each file in slot order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
