"""A stored index for the four page searches: which rows hold which three consecutive characters.

A row can only contain a term if it holds all of the term's three-character sequences (grams). So a search reads the
index entries of those few grams, keeps the rows that have all of them, and checks the term itself on these rows. An
entry lists the rows of one block that hold a gram. The entries of a block lie sorted by gram in small Parquet pages, so
that Spark skips the pages of all other grams. Rows are indexed where they are read: nothing is shuffled by gram, and a
gram that stands in every row, such as a currency sign with its space, has as many entries as there are blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassaflow.plans import reports
from kassaflow.sources.store import Store

GRAM = 3
ID = {"customers": "customer_id", "orders": "order_id", "stock": "product_id", "catalog": "product_id"}
_BLOCK_BITS = 15  # places in a block fit a smallint
_STRETCH_BITS = 12  # rows are skipped in stretches of 4096
_MOST_SPANS = 1000  # beyond this many stretches a search reads the report's rows without listing them
_PAGE_ENTRIES = 1000  # entries in one Parquet page, the least that a search reads
_MOST_CHARACTERS = 4_000_000  # indexed at a time


def searched_reports(store: Store) -> dict[str, DataFrame]:
    """The rows that each search returns, by report."""
    return {"customers": reports.customer_report(store.customers), "orders": reports.order_report(store),
            "stock": reports.stock_report(store.products), "catalog": reports.catalog_availability(store.products)}


def _block_entries(texts, places, block: int):
    """``gram, block, matches, places`` for each distinct gram of ``texts``, sorted by gram."""
    import numpy as np
    import pyarrow as pa

    characters = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    used = np.unique(characters)
    if len(used) ** GRAM * len(texts) >= 2 ** 63:  # too many different characters for one number per gram and row
        half = len(texts) // 2
        return pa.concat_tables([_block_entries(texts[:half], places[:half], block),
                                 _block_entries(texts[half:], places[half:], block)])
    code = np.zeros(int(used[-1]) + 1 if len(used) else 1, np.int64)
    code[used] = np.arange(len(used))
    code = code[characters]
    ends = max(len(code) - GRAM + 1, 0)
    gram = np.zeros(ends, np.int64)
    for i in range(GRAM):
        gram = gram * len(used) + code[i:i + ends]
    inside = row[:ends] == row[len(row) - ends:]
    held = np.sort((gram * len(texts) + row[:ends])[inside])
    held = held[np.diff(held, prepend=-1) != 0]
    gram, row = np.divmod(held, max(len(texts), 1))
    first = np.flatnonzero(np.diff(gram, prepend=-1))
    letters = np.stack([used[gram[first] // len(used) ** i % len(used)] for i in reversed(range(GRAM))], axis=1)
    joined = letters.astype("<u4").tobytes().decode("utf-32-le")
    bounds = np.append(first, len(gram)).astype(np.int32)
    return pa.table({
        "gram": pa.array([joined[i:i + GRAM] for i in range(0, len(joined), GRAM)], pa.string()),
        "block": pa.array(np.full(len(first), block, np.int64)), "matches": pa.array(np.diff(bounds).astype(np.int64)),
        "places": pa.ListArray.from_arrays(bounds, pa.array(places[row].astype(np.int16)))})


def _entries(batches: Iterator) -> Iterator:
    """The index entries of rows ``line, text``, for one block after another; long texts are taken fewer at a time."""
    import numpy as np

    for batch in batches:
        lines, texts = batch.column("line").to_numpy(), batch.column("text").to_pylist()
        part = np.cumsum([len(t) for t in texts]) // _MOST_CHARACTERS
        cuts = np.flatnonzero(np.diff(lines >> _BLOCK_BITS) | np.diff(part)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(texts)]):
            if end > start:
                block = int(lines[start]) >> _BLOCK_BITS
                yield from _block_entries(texts[start:end], lines[start:end] - (block << _BLOCK_BITS), block).to_batches()


def write_search_index(rows: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write each report's rows and grams under ``folder``; returns ``report, gram, matches``, the rows with each gram."""
    matches = None
    for report, found in rows.items():
        spark = found.sparkSession
        columns, sep = reports.SEARCHED[report]
        (found.sortWithinPartitions(ID[report]).withColumn("line", F.monotonically_increasing_id())
         .withColumn("stretch", F.shiftright("line", _STRETCH_BITS)).write.parquet(f"{folder}/{report}/rows"))
        texts = spark.read.parquet(f"{folder}/{report}/rows").select("line", F.lower(F.concat_ws(sep, *columns)).alias("text"))
        (texts.mapInArrow(_entries, "gram string, block bigint, matches bigint, places array<smallint>")
         .write.option("parquet.page.row.count.limit", _PAGE_ENTRIES).parquet(f"{folder}/{report}/grams"))
        counted = (spark.read.parquet(f"{folder}/{report}/grams").groupBy("gram").agg(F.sum("matches").alias("matches"))
                   .select(F.lit(report).alias("report"), "gram", "matches"))
        matches = counted if matches is None else matches.union(counted)
    return matches


def search_stored(spark: SparkSession, folder: str, report: str, term: str) -> DataFrame:
    """The rows that the search of ``report`` returns for ``term``, from an index written by ``write_search_index``.

    Terms of three characters or more read only the index entries of their own grams, then the stretches of rows that
    these name. Shorter terms look through the stored rows.
    """
    rows = spark.read.parquet(f"{folder}/{report}/rows")
    lowered = term.lower()
    wanted = {lowered[i:i + GRAM] for i in range(len(lowered) - GRAM + 1)}
    if wanted:
        entries = spark.read.parquet(f"{folder}/{report}/grams").where(F.col("gram").isin(*wanted))
        held = entries.select("block", F.explode("places").alias("place")).groupBy("block", "place").agg(
            F.count(F.lit(1)).alias("held")).where(F.col("held") == len(wanted))
        lines = held.select((F.shiftleft("block", _BLOCK_BITS) + F.col("place")).alias("line"))
        stretches = [r[0] for r in lines.select(F.shiftright("line", _STRETCH_BITS)).distinct().limit(_MOST_SPANS + 1).collect()]
        if len(stretches) <= _MOST_SPANS:
            rows = rows.where(F.col("stretch").isin(*stretches)) if stretches else rows.limit(0)
        rows = rows.join(lines, "line", "left_semi")
    return reports.search_rows(rows.drop("line", "stretch"), term, *reports.SEARCHED[report])
