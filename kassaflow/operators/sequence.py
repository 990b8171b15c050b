"""Row numbering over a total order, globally or within groups, without a single-task window.

``row_number().over(Window.orderBy(...))`` moves every row to one task, and
``Window.partitionBy(key)`` puts a hot key (a corporate account holding a large
share of all orders) into one task. Both fail at scale. Global positions are
numbered like ``zipWithIndex`` on DataFrames:

1. A global sort range-partitions the rows. The sort key always ends in a unique
   column, so range boundaries can fall between rows that tie on the rest.
2. ``monotonically_increasing_id`` tags each row with (partition, offset). The
   tagged rows are written once as parquet under the session's checkpoint folder
   (``materialize``), so the tags are fixed, lineage is cut, and later stages read
   them back instead of re-running the sort.
3. A tiny table with the rows of each partition is built from the tags. Its size is
   bounded by the partition count, so it is broadcast.

Places within groups are counted inside slices of a group (``with_group_sequence``).
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TAG = "__row_tag"
PART = "__part"
SLICE = "__slice"
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row offset in its low 33 bits


def checkpoint_folder(df_or_spark) -> str:
    """The shared checkpoint folder of the session (``spark.checkpoint.dir``).

    Accepts a DataFrame or a SparkSession. Uses the running context's folder when
    there is one, else the setting itself (sessions without a local context).
    """
    spark = df_or_spark.sparkSession if isinstance(df_or_spark, DataFrame) else df_or_spark
    folder = None
    try:
        folder = spark.sparkContext.getCheckpointDir()
    except Exception:
        folder = None
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "No checkpoint folder is set. Set spark.checkpoint.dir to a folder every "
            "executor can reach (or call sparkContext.setCheckpointDir) before running this job.")
    return folder


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` once as parquet to a new folder under the checkpoint folder and read it back.

    Like ``checkpoint()`` this fixes non-deterministic values and cuts lineage, so a
    lost executor re-reads files instead of recomputing upstream stages; it runs a
    single job and stores columnar, compressed data.
    """
    path = f"{checkpoint_folder(df).rstrip('/')}/tables/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def tag_sorted(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``df`` range-sorted by ``order`` and written out, with ``TAG`` (partition and offset) and ``PART``."""
    tagged = materialize(df.sort(*order).withColumn(TAG, F.monotonically_increasing_id()), "sorted")
    return tagged.withColumn(PART, F.shiftright(F.col(TAG), _LOCAL_BITS))


def _local_index() -> Column:
    return F.col(TAG).bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add ``name``: the 1-based place of each row in ``order``.

    ``order`` must be a total order (end it with a unique key). Row order of the
    result is not meaningful; ``name`` carries the order.
    """
    tagged = tag_sorted(df, order)
    per_part = tagged.groupBy(PART).agg(F.count(F.lit(1)).alias("__rows"))
    # One row per partition: a single-task window here is bounded by the partition count.
    offsets = per_part.select(
        PART,
        F.coalesce(F.sum("__rows").over(Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("__offset"))
    out = tagged.join(F.broadcast(offsets), PART, "left")
    position = (_local_index() + F.coalesce(F.col("__offset"), F.lit(0)) + 1).cast("bigint")
    return out.withColumn(name, position).drop(TAG, PART, "__offset")


def with_group_sequence(
    df: DataFrame,
    group: Sequence[str],
    slice_by: Column,
    order: Sequence[Column],
    name: str = "position",
    running: dict[str, Column] | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based place of each row within its group in ``order``.

    ``running`` maps output names to columns whose running sum (NULLs ignored, 0
    when all are NULL so far) is added in the same pass. ``group`` plus ``order``
    must be a total order, and group keys must not be NULL.

    ``slice_by`` cuts a group into slices: a value that is never NULL and never falls
    along ``order``, such as the day of a time. Rows are numbered inside their slice,
    and the rows and sums of the group's earlier slices are added. A task so holds one
    slice of a group, however large the group is.
    """
    running = running or {}
    sliced = df.withColumn(SLICE, slice_by)
    keys = [*group, SLICE]
    in_slice = Window.partitionBy(*keys).orderBy(*order)
    local = sliced.select(
        "*", F.row_number().over(in_slice).alias("__n"),
        *[F.sum(value).over(in_slice.rowsBetween(Window.unboundedPreceding, 0)).alias(f"__sum_{out}")
          for out, value in running.items()])

    slices = sliced.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__n"), *[F.sum(value).alias(f"__sum_{out}") for out, value in running.items()])
    before = Window.partitionBy(*group).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    earlier = slices.select(
        *keys, F.sum("__n").over(before).alias("__n_before"),
        *[F.sum(f"__sum_{out}").over(before).alias(f"__before_{out}") for out in running])

    def total(own: str, carried: str) -> Column:
        return F.coalesce(F.col(own), F.lit(0)) + F.coalesce(F.col(carried), F.lit(0))

    return local.join(earlier, keys).select(
        *df.columns, total("__n", "__n_before").cast("bigint").alias(name),
        *[total(f"__sum_{out}", f"__before_{out}").alias(out) for out in running])


def assign_ids(df: DataFrame, order: Sequence[Column], base: Column | int, name: str) -> DataFrame:
    """Add ``name`` = ``base`` + the 1-based place of the row in ``order``.

    ``base`` is usually the largest existing id (a one-row aggregate), so ids
    continue the table's sequence and a rerun on the same input gives the same ids.
    """
    base_col = base if isinstance(base, Column) else F.lit(base)
    ranked = with_position(df, order, "__rank")
    return ranked.withColumn(name, (base_col + F.col("__rank")).cast("bigint")).drop("__rank")
