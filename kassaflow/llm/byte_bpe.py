"""Byte-level BPE encoding and decoding by a rank file, run by sentencepiece.

The rank file (one base64 token and its rank a line) is turned into a sentencepiece BPE model without
training: each token becomes a piece with its bytes mapped to printable characters, scored by its negative
rank, so that the merge with the lowest rank always comes first. Texts are split by the vocabulary's pattern,
and each match is encoded alone.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame

from kassaflow.llm.arrow import slices

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MEMO_WORDS = 500_000

# Each byte as one printable character: Latin-1 letters and signs stand for themselves, the others move up past 255.
_PLAIN = [*range(33, 127), *range(161, 173), *range(174, 256)]
_CHARS = {b: chr(b) for b in _PLAIN} | {b: chr(256 + i) for i, b in enumerate(sorted({*range(256)} - {*_PLAIN}))}
_TO_CHARS = str.maketrans({chr(b): c for b, c in _CHARS.items()})


def _field(number: int, value: bytes | int | float) -> bytes:
    """One field in protocol-buffer wire format."""
    def varint(n: int) -> bytes:
        out = b""
        while n > 127:
            out, n = out + bytes([n & 127 | 128]), n >> 7
        return out + bytes([n])

    if isinstance(value, bytes):
        return varint(number << 3 | 2) + varint(len(value)) + value
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    return varint(number << 3) + varint(value)


def read_ranks(rank_file: bytes) -> list[bytes]:
    """Tokens in order of rank."""
    pairs = [line.split() for line in rank_file.splitlines() if line]
    tokens = {int(rank): base64.b64decode(token) for token, rank in pairs}
    return [tokens[i] for i in range(len(tokens))]


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece model whose piece ids are the ranks; the unknown piece comes last."""
    pieces = [_field(1, token.decode("latin-1").translate(_TO_CHARS).encode()) + _field(2, float(-rank))
              for rank, token in enumerate(tokens)]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    trainer = _field(3, 2) + _field(4, len(pieces)) + _field(40, len(tokens))
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, p) for p in pieces) + _field(2, trainer) + _field(3, normalizer)


class ByteBPE:
    """Encodes texts to rank ids and back."""

    def __init__(self, rank_file: bytes, pattern: str = PATTERN) -> None:
        self.tokens = read_ranks(rank_file)
        self.split = regex.compile(pattern).findall
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(self.tokens))
        self.memo: dict[str, bytes] = {}

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        parts = self.split(text or "")
        new = list({p for p in parts if p not in self.memo})
        if new:
            if len(self.memo) + len(new) > MEMO_WORDS:
                self.memo, new = {}, list(set(parts))
            mapped = [p.encode().decode("latin-1").translate(_TO_CHARS) for p in new]
            for part, ids in zip(new, self.pieces.encode(mapped, num_threads=1)):
                self.memo[part] = struct.pack(f"<{len(ids)}I", *ids)
        return b"".join([self.memo[p] for p in parts])

    def decode(self, ids: bytes) -> bytes:
        """The bytes that ``ids`` stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def _coder(rank_file: bytes) -> ByteBPE:
    """One coder for each Python worker, kept between tasks."""
    return ByteBPE(rank_file)


def _coded(batches: Iterable[pa.RecordBatch], rank_file, make):
    coder = _coder(rank_file.value)
    for part in slices(batches, "text"):
        yield make(part, coder)


def encode_documents(documents: DataFrame, rank_path: str, keep_ids: bool = True) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` and, if ``keep_ids``, ``ids`` for every row of ``documents``.

    ``ids`` holds the whole text's token ids as little-endian 32-bit integers. ``decoded_sha256`` is the digest
    of the bytes that decoding gives back. A null text counts as empty. Repeated rows give repeated results.
    """
    with open(rank_path, "rb") as file:  # read once here; tasks get it as a broadcast
        rank_file = documents.sparkSession.sparkContext.broadcast(file.read())

    def make(part, coder):
        ids = [coder.encode(t) for t in part.column("text").to_pylist()]
        columns = {"doc_id": part.column("doc_id"), "n_tokens": pa.array([len(i) // 4 for i in ids], pa.int64()),
                   "ids_sha256": pa.array([hashlib.sha256(i).hexdigest() for i in ids]),
                   "decoded_sha256": pa.array([hashlib.sha256(coder.decode(i)).hexdigest() for i in ids])}
        if keep_ids:
            columns["ids"] = pa.array(ids, pa.binary())
        return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids binary" * keep_ids
    return documents.select("doc_id", "text").mapInArrow(lambda batches: _coded(batches, rank_file, make), schema)


def decode_documents(encoded: DataFrame, rank_path: str) -> DataFrame:
    """``doc_id, text`` from the ``ids`` that ``encode_documents`` gave."""
    with open(rank_path, "rb") as file:
        rank_file = encoded.sparkSession.sparkContext.broadcast(file.read())

    def decode(batches):
        coder = _coder(rank_file.value)
        for batch in batches:
            texts = [coder.decode(i or b"").decode() for i in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())],
                                             names=["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")
