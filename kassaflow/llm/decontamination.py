"""Find and remove passages of benchmark items in training documents.

Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased. An item's windows
are all its sequences of ten consecutive words; a shorter item is one window. Each task turns its
documents into shards of at most ``SHARD_WORDS`` words, builds an FM-index over each, and searches all
windows at once, so the only data that moves is the benchmark. A benchmark too large to send to every
task is searched in blocks, one pass over the documents for each; only one block is held at a time.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassaflow.llm.arrow import slices
from kassaflow.llm.fm_index import FMIndex
from kassaflow.operators.sequence import materialize

WINDOW = 10
SHARD_WORDS = 1_000_000
BLOCK_BYTES = 16_000_000

_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_FOUND = "spans array<struct<start:long,end:long>>, items array<string>"
_EARLIER = "__earlier_hits"

_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                    for b in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


class Windows:
    """The distinct windows of benchmark items, as rows of word numbers, and the items that hold each."""

    def __init__(self, items: list[tuple[str, str | None]], width: int = WINDOW) -> None:
        self.width, self.vocabulary = width, {}
        found: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            numbers = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)]
            for start in range(max(len(numbers) - width, 0) + 1 if numbers else 0):
                found.setdefault(tuple(numbers[start:start + width]), set()).add(item)
        self.items = [sorted(x) for x in found.values()]
        self.lengths = np.array([len(w) for w in found], np.int64)
        self.rows = np.array([(-1,) * (width - len(w)) + w for w in found], np.int64).reshape(-1, width)

    def search(self, texts: list[str | None]) -> list[tuple[np.ndarray, set[str]]]:
        """For each text, which of its words stand in an occurring window, and the items found."""
        results = []
        pieces, held = [], 0
        for text in texts:
            numbers = np.array([self.vocabulary.get(w, 0) for w in words_of(text)], np.int64)
            results.append((np.zeros(len(numbers), bool), set()))
            for start in range(0, len(numbers), SHARD_WORDS):  # neighbours overlap, so no window is cut
                piece = numbers[start:start + SHARD_WORDS + self.width - 1]
                if held + len(piece) > SHARD_WORDS and pieces:
                    self._search_shard(pieces, results)
                    pieces, held = [], 0
                pieces.append((len(results) - 1, start, piece))
                held += len(piece) + 1
        if pieces:
            self._search_shard(pieces, results)
        return results

    def _search_shard(self, pieces, results) -> None:
        if not len(self.rows):
            return
        shard = np.concatenate([x for _, _, piece in pieces for x in (piece, [0])])
        starts = np.cumsum([0] + [len(piece) + 1 for _, _, piece in pieces[:-1]])
        window, place = FMIndex(shard).search(self.rows)
        for w, p, k in zip(window.tolist(), place.tolist(), (np.searchsorted(starts, place, "right") - 1).tolist()):
            row, offset, _ = pieces[k]
            hit, items = results[row]
            first = offset + p - int(starts[k])
            hit[first:first + int(self.lengths[w])] = True
            items.update(self.items[w])


def spans_of(hit: np.ndarray) -> list[tuple[int, int]]:
    """Merged spans (first word, word after the last) of the marked words."""
    edges = np.flatnonzero(np.diff(np.r_[False, hit, False].astype(np.int8)))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def _spans_column(hit: np.ndarray) -> list[dict[str, int]]:
    return [{"start": a, "end": b} for a, b in spans_of(hit)]


def _marked(found: list[tuple[np.ndarray, set[str]]], hits: pa.Array) -> list[tuple[np.ndarray, set[str]]]:
    """``found`` with the spans and items of earlier blocks of the benchmark added."""
    for (hit, items), earlier in zip(found, hits.to_pylist()):
        for block in earlier or ():
            items.update(block["items"])
            for span in block["spans"]:
                hit[span["start"]:span["end"]] = True
    return found


def _search(documents: DataFrame, benchmark: DataFrame, answer: Callable, schema) -> DataFrame:
    """What ``answer`` makes of each batch of rows and, for each row, its words inside windows and the items found.

    The benchmark is searched in blocks of about ``BLOCK_BYTES`` of item text. For all but the last one, the hits
    are written by the digest of the text they stand in, and the block is released before the next is read.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
    count = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1

    def load(block: int):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(count)) == block).collect()
        return spark.sparkContext.broadcast(Windows([(r.item, r.text) for r in rows]))

    def hits_in(windows):
        def search(batches):
            for part in slices(batches, "text", 8_000_000):
                found = windows.value.search(part.column("text").to_pylist())
                rows = [i for i, (hit, _) in enumerate(found) if hit.any()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("digest").take(pa.array(rows, pa.int64())),
                     pa.array([_spans_column(found[i][0]) for i in rows], _SPANS),
                     pa.array([sorted(found[i][1]) for i in rows], pa.list_(pa.string()))], names=["digest", "spans", "items"])
        return search

    digest = F.sha2("text", 256)
    written = []
    for block in range(count - 1):
        windows = load(block)
        hits = documents.select(digest.alias("digest"), "text").mapInArrow(
            hits_in(windows), f"digest string, {_FOUND}").dropDuplicates(["digest"])
        written.append(materialize(hits, "benchmark_hits"))
        windows.destroy()
    last, split = load(count - 1), count > 1
    if split:
        # One row for each text and block; written first, so that the join splits a text that many rows share.
        earlier = materialize(reduce(DataFrame.union, written).groupBy("digest").agg(
            F.collect_list(F.struct("spans", "items")).alias(_EARLIER)), "benchmark_hits")
        documents = documents.withColumn("__digest", digest).join(
            earlier.withColumnRenamed("digest", "__digest"), "__digest", "left").drop("__digest")

    def search(batches):
        for part in slices(batches, "text", 8_000_000):
            found = last.value.search(part.column("text").to_pylist())
            if split:
                found = _marked(found, part.column(_EARLIER))
                part = part.drop_columns([_EARLIER])
            yield answer(part, found)

    return documents.mapInArrow(search, schema)


def find_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, n_words, spans, items`` for every row of ``documents``.

    ``spans`` are the merged stretches of words (counted from 0, end excluded) inside occurrences of any
    window, ``items`` the ids of the items found, as sorted strings. A null or empty text has no words and no
    hits; an item without words finds nothing; items that share an id count as one, a null id as an empty one.
    Repeated rows give repeated results. Other columns are ignored.
    """
    def answer(part, found):
        return pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array([len(h) for h, _ in found], pa.int64()),
             pa.array([_spans_column(h) for h, _ in found], _SPANS),
             pa.array([sorted(i) for _, i in found], pa.list_(pa.string()))],
            names=["doc_id", "n_words", "spans", "items"])

    return _search(documents.select("doc_id", "text"), benchmark, answer, f"doc_id long, n_words long, {_FOUND}")


def without_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the given spans of words; a line break stands where a span was."""
    words = [m.span() for m in _WORD.finditer(text)]
    parts, at = [], 0
    for first, end in spans:
        parts.append(text[at:words[first][0]].rstrip(" "))
        at = words[end - 1][1]
    return "\n".join([*parts, text[at:].lstrip(" ")]).strip("\n")


def remove_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` with every passage that ``find_passages`` reports cut out of ``text``.

    Documents without hits stay as they are. A document that holds nothing else is dropped. ``n_chars``, where
    the table has it, follows the new text; other columns are unchanged.
    """
    names = documents.columns

    def answer(part, found):
        changed = [i for i, (hit, _) in enumerate(found) if hit.any()]
        if not changed:
            return part
        texts = part.column("text").to_pylist()
        lengths = part.column("n_chars").to_pylist() if "n_chars" in names else None
        for i in changed:
            texts[i] = without_spans(texts[i], spans_of(found[i][0]))
            if lengths:
                lengths[i] = len(texts[i])
        columns = {n: part.column(n) for n in names} | {"text": pa.array(texts, part.schema.field("text").type)}
        if lengths:
            columns["n_chars"] = pa.array(lengths, part.schema.field("n_chars").type)
        kept = [not (hit.any() and not words_of(text)) for (hit, _), text in zip(found, texts)]
        return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns)).filter(pa.array(kept))

    return _search(documents, benchmark, answer, documents.schema)
