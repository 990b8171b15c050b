"""Ranked search over an inverted index, by MaxScore with block maxima.

``build_index`` cuts documents into shards of bounded size. A shard lists, for each of its terms, the documents that
hold it in compressed blocks, and with each block the highest impact in it. ``search`` scores a shard without reading
most blocks: a term's highest impact anywhere bounds what it can add to a score, so documents that only hold terms
with small bounds can't reach the best found so far. Those terms' lists aren't essential. Candidates come from the
other lists, and a candidate is given up as soon as the maxima of the blocks it falls into can't lift it over the
threshold; such blocks are never decompressed. Each task keeps one heap for each query over all its shards, and the
heaps are merged at the end.

Terms are runs of ASCII letters, digits and all characters beyond ASCII, with A-Z lower-cased. Scores are whole
numbers, so results don't depend on how documents are dealt into shards.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kassaflow.llm.arrow import groups, slices
from kassaflow.operators.sequence import materialize

SHARD_BYTES = 8_000_000
BLOCK = 128
QUERY_BYTES = 1_000_000
INDEX_SCHEMA = ("shard long, term string, last int, documents int, top long, postings binary, "
                "doc_ids array<long>, norms array<long>")
# Every ASCII byte that no term holds becomes a space, A-Z become a-z.
_FOLDED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    """The terms of ``text`` in order, with repeats; none for a null text."""
    return (text or "").encode().translate(_FOLDED).split()


def impact(occurrences, norm):
    """What ``occurrences`` of a term add to a document's score, before the term's weight."""
    return 1_000_000_000 * occurrences // (1000 * occurrences + 12 * norm)


def compress(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-negative numbers in seven-bit groups, the last one below 128: all bytes, and where each number ends."""
    sizes = 1 + sum((numbers >= 1 << bits).astype(np.int64) for bits in range(7, 63, 7))
    ends = np.cumsum(sizes)
    out = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint8)
    for place in range(int(sizes.max(initial=0))):
        more = sizes > place
        out[(ends - sizes)[more] + place] = (numbers[more] >> 7 * place & 127) | (sizes[more] > place + 1) * 128
    return out, ends


def decompress(data: bytes) -> np.ndarray:
    """The numbers in what ``compress`` made."""
    octets = np.frombuffer(data, np.uint8)
    starts = np.r_[0, np.flatnonzero(octets < 128)[:-1] + 1]
    place = np.arange(len(octets)) - np.repeat(starts, np.diff(np.r_[starts, len(octets)]))
    return np.add.reduceat((octets & 127).astype(np.int64) << 7 * place, starts)


def _sizes(batches):
    """Documents with terms, and all their terms."""
    for batch in batches:
        lengths = [len(terms_of(text.as_py())) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([pa.array([sum(n > 0 for n in lengths)]), pa.array([sum(lengths)])],
                                         names=["documents", "terms"])


def _shard(doc_ids: list, texts: list, shard: int, documents: int, terms: int) -> pa.RecordBatch | None:
    """The index rows of one shard: its documents first, then the blocks of each term."""
    words = [terms_of(t) for t in texts]
    order = sorted((i for i, w in enumerate(words) if w), key=lambda i: (doc_ids[i] is None, doc_ids[i] or 0))
    if not order:
        return None
    norms = np.array([75 + 25 * len(words[i]) * documents // terms for i in order], np.int64)
    number = defaultdict(count().__next__)
    coded = [np.fromiter(map(number.__getitem__, words[i]), np.int64, len(words[i])) * len(order) + place
             for place, i in enumerate(order)]
    pairs, occurrences = np.unique(np.concatenate(coded), return_counts=True)
    term, place = np.divmod(pairs, len(order))

    first_of_term = np.r_[0, np.flatnonzero(np.diff(term)) + 1]
    rank = np.arange(len(term)) - np.repeat(first_of_term, np.diff(np.r_[first_of_term, len(term)]))
    starts = np.flatnonzero(rank % BLOCK == 0)
    ends = np.r_[starts[1:], len(term)]
    gaps = np.diff(place, prepend=0)
    gaps[starts] = place[starts]
    data, bounds = compress(np.column_stack([gaps, occurrences]).ravel())
    offsets = np.r_[0, 0, bounds[2 * ends - 1]].astype(np.int32)
    top = np.maximum.reduceat(impact(occurrences, norms[place]), starts)

    rows = len(starts) + 1
    names = pa.array(list(number), pa.binary()).cast(pa.string()).take(pa.array(term[starts]))
    lists = pa.list_(pa.int64())
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(rows, shard)), pa.concat_arrays([pa.array([""]), names]),
         pa.array(np.r_[0, place[ends - 1]], pa.int32()), pa.array(np.r_[len(order), ends - starts], pa.int32()),
         pa.array(np.r_[0, top]),
         pa.Array.from_buffers(pa.binary(), rows, [None, pa.py_buffer(offsets), pa.py_buffer(data)]),
         pa.concat_arrays([pa.array([[doc_ids[i] for i in order]], lists), pa.nulls(rows - 1, lists)]),
         pa.concat_arrays([pa.array([norms], lists), pa.nulls(rows - 1, lists)])],
        names=["shard", "term", "last", "documents", "top", "postings", "doc_ids", "norms"])


def build_index(documents: DataFrame) -> DataFrame:
    """An index of every row of ``documents`` (``doc_id, text``), to be written or passed to ``search``.

    One row for each shard, term and block of at most ``BLOCK`` documents; the row with an empty term names the
    shard's documents. Documents without terms, or null, are in no shard. Repeated rows are documents of their own.
    Other columns are ignored.
    """
    size = documents.select("text").mapInArrow(_sizes, "documents long, terms long").agg(
        F.sum("documents").alias("documents"), F.sum("terms").alias("terms")).first()

    def index(batches):
        shards = count(TaskContext.get().partitionId() << 33)
        for part in slices(batches, "text", SHARD_BYTES):
            rows = _shard(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), next(shards),
                          size.documents, size.terms)
            if rows is not None:
                yield rows

    return documents.select("doc_id", "text").mapInArrow(index, INDEX_SCHEMA)


class Shard:
    """One shard's lists for the terms of a set of queries."""

    def __init__(self, table: pa.Table):
        table = table.combine_chunks()
        names = table.column("term").to_pylist()
        self.doc_ids = table.column("doc_ids")[0].values
        self.norms = table.column("norms")[0].values.to_numpy()
        self.last, self.top = table.column("last").to_numpy(), table.column("top").to_numpy()
        self.postings = table.column("postings")
        edges = [i for i in range(1, len(names)) if names[i] != names[i - 1]] + [len(names)]
        self.lists = {names[a]: (a, b) for a, b in zip(edges, edges[1:])}
        self.read: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def block(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and impacts of the documents in a block, decompressed once."""
        if row not in self.read:
            gaps, occurrences = decompress(self.postings[row].as_py()).reshape(-1, 2).T
            places = np.cumsum(gaps)
            self.read[row] = places, impact(occurrences, self.norms[places])
        return self.read[row]

    def best(self, query: list[tuple[str, int, int]], k: int, threshold: int) -> list[tuple[int, int]]:
        """``(place, score)`` of the ``k`` best documents for ``query`` that reach ``threshold``.

        ``query`` holds (term, weight, bound) with the highest bound first.
        """
        held = [(*self.lists[term], weight, bound) for term, weight, bound in query if term in self.lists]
        rest = np.cumsum([0] + [bound for *_, bound in reversed(held)])[::-1]  # rest[i]: what lists i, i + 1, ... can add
        essential = int((rest[:-1] >= threshold).sum())
        scores = np.zeros(len(self.norms), np.int64)
        for first, end, weight, _ in held[:essential]:
            for row in range(first, end):
                places, impacts = self.block(row)
                scores[places] += weight * impacts
        found = np.flatnonzero(scores)
        for i, (first, end, weight, _) in enumerate(held[essential:], essential):
            found = found[scores[found] + rest[i] >= threshold]
            at = first + np.searchsorted(self.last[first:end], found)
            most = np.where(at < end, weight * self.top[np.minimum(at, end - 1)], 0)
            alive = scores[found] + most + rest[i + 1] >= threshold
            found, at = found[alive], at[alive]
            for row in np.unique(at[at < end]).tolist():
                places, impacts = self.block(row)
                wanted = found[at == row]
                where = np.searchsorted(places, wanted)
                hit = places[where] == wanted
                scores[wanted[hit]] += weight * impacts[where[hit]]
        found = found[scores[found] >= max(threshold, 1)]
        order = np.lexsort((found, -scores[found]))[:k]
        return [(int(p), int(scores[p])) for p in found[order]]


def _search_block(index: DataFrame, items: list, k: int, documents: int) -> DataFrame:
    """``item, doc_id, score``: the best documents of each task's shards for a list of (item, text)."""
    spark = index.sparkSession
    asked = {item: Counter(t.decode() for t in terms_of(text)) for item, text in items}
    vocabulary = spark.createDataFrame([(t,) for t in {"", *(t for terms in asked.values() for t in terms)}], "term string")
    lists = materialize(index.join(F.broadcast(vocabulary), "term"), "query_lists")
    known = {r.term: (int(1000 * math.log((2 * documents + 2) / (2 * r.held + 1))), r.top)
             for r in lists.where("term != ''").groupBy("term").agg(F.sum("documents").alias("held"),
                                                                   F.max("top").alias("top")).collect()}
    queries = {item: sorted(((t, known[t][0] * n, known[t][0] * n * known[t][1]) for t, n in terms.items() if t in known),
                            key=lambda part: (-part[2], part[0])) for item, terms in asked.items()}
    shared = spark.sparkContext.broadcast({item: query for item, query in queries.items() if query})

    def search(batches):
        heaps = {item: [] for item in shared.value}
        for table in groups(batches, ["shard"]):
            shard = Shard(table)
            for item, query in shared.value.items():
                heap = heaps[item]
                threshold = -heap[-1][0] if len(heap) == k else 0
                found = [(-score, shard.doc_ids[place].as_py()) for place, score in shard.best(query, k, threshold)]
                if found:
                    heaps[item] = sorted(heap + found, key=lambda f: (f[0], f[1] is None, f[1] or 0))[:k]
        rows = [(item, doc_id, -score) for item, heap in heaps.items() for score, doc_id in heap]
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows)] or
                                         [pa.array([], pa.int64())] * 3, names=["item", "doc_id", "score"])

    return (lists.select("shard", "term", "last", "top", "postings", "doc_ids", "norms")
            .repartition("shard").sortWithinPartitions("shard", "term", "last")
            .mapInArrow(search, "item long, doc_id long, score long"))


def search(index: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents of each row of ``queries`` (``item_id, text``).

    ``index`` comes from ``build_index``, or is its written copy. Documents of equal score rank by ascending
    ``doc_id``, a null one last; only scores above 0 count. A query without terms, or null, finds nothing. Rows of
    ``queries`` that share an ``item_id`` are ranked one by one, each with its own ranks from 1.

    Queries are taken in blocks of about ``QUERY_BYTES`` of text: a block's terms are sent to all tasks, each block
    reads only its own terms' lists, and its results are written before the next one starts.
    """
    items = materialize(queries.select("item_id", "text").withColumn("item", F.monotonically_increasing_id()), "queries")
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES + 1
    documents = index.where("term = ''").agg(F.sum("documents")).first()[0] or 0
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).select("item", "text").collect()
        part = materialize(_search_block(index, [tuple(r) for r in rows], k, documents), "found")
        found = part if found is None else found.union(part)
    # A task sends at most k rows for each query.
    best = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.join(items.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")
