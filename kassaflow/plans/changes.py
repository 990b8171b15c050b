"""What differs between two states of the store, row by row."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassaflow.operators.sequence import materialize
from kassaflow.sources.store import STORE_TABLES, Store


@dataclass(frozen=True)
class StoreChanges:
    """``summary``: ``table_name, id, removed, added``; ``removed`` and ``added``: the rows themselves, by table."""

    summary: DataFrame
    removed: dict[str, DataFrame]
    added: dict[str, DataFrame]


def unpaired_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Each distinct row that one state has more often, with ``surplus``: how much more often ``old`` has it (or less).

    Rows are equal when all columns are, NULL being equal to NULL. A column that one state lacks is NULL there. Equal
    rows are counted before they are shuffled, so a row repeated many times costs no more than one.
    """
    both = old.withColumn("surplus", F.lit(1)).unionByName(new.withColumn("surplus", F.lit(-1)), allowMissingColumns=True)
    columns = [c for c in both.columns if c != "surplus"]
    return both.groupBy(*columns).agg(F.sum("surplus").alias("surplus")).where("surplus != 0")


def _repeated(rows: DataFrame, times) -> DataFrame:
    return rows.select("*", F.explode(F.sequence(F.lit(1), times)).alias("__copy")).drop("surplus", "__copy")


def store_changes(old: Store, new: Store) -> StoreChanges:
    """Rows removed and added between two states of the five tables.

    Each old row pairs with at most one equal new row; a changed row counts as removed and as added. ``id`` is the
    table's first column. Equal states give no rows, and the order of rows doesn't matter.
    """
    summaries, removed, added = [], {}, {}
    for name in STORE_TABLES:
        before = getattr(old, name)
        rows = materialize(unpaired_rows(before, getattr(new, name)), f"{name}_changes")
        removed[name] = _repeated(rows.where("surplus > 0"), F.col("surplus"))
        added[name] = _repeated(rows.where("surplus < 0"), -F.col("surplus"))
        summaries.append(rows.groupBy(F.col(before.columns[0]).alias("id")).agg(
            F.sum(F.greatest("surplus", F.lit(0))).alias("removed"),
            F.sum(F.greatest(-F.col("surplus"), F.lit(0))).alias("added"))
            .select(F.lit(name).alias("table_name"), "id", "removed", "added"))
    return StoreChanges(reduce(DataFrame.union, summaries), removed, added)
