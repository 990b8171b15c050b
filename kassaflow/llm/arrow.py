"""Small helpers for functions that Spark runs over Arrow batches (``mapInArrow``)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa


def slices(batches: Iterable[pa.RecordBatch], text: str, most_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, cut so that a slice's ``text`` column has about ``most_bytes`` at most.

    A longer single text makes a slice of its own; no text is cut.
    """
    for batch in batches:
        start, held = 0, 0
        for row, value in enumerate(batch.column(text)):
            size = len(value.as_buffer()) if value.is_valid else 0
            if row > start and held + size > most_bytes:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size
        if batch.num_rows > start:
            yield batch.slice(start)


def groups(batches: Iterable[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.Table]:
    """Each run of rows with equal ``keys`` as one table; the rows must arrive sorted by them."""
    held: list[pa.RecordBatch] = []
    held_key = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = list(zip(*(batch.column(k).to_pylist() for k in keys)))
        start = 0
        for row in range(1, len(rows) + 1):
            if row < len(rows) and rows[row] == rows[start]:
                continue
            if held and rows[start] != held_key:
                yield pa.Table.from_batches(held)
                held = []
            held_key = rows[start]
            held.append(batch.slice(start, row - start))
            start = row
    if held:
        yield pa.Table.from_batches(held)
