"""Near-duplicates by SimHash: fingerprints at most three bits apart, found through Golay codewords.

A fingerprint has 64 bits, one for each bit position that is set in over half of the text's shingle hashes. It is
cut into three segments. A segment that differs in at most one bit still shares a Golay codeword (see ``golay``), so a
codeword's index is a key that survives the differing bit. Three differing bits leave only two cases:

- A segment is equal, and of the other two one differs in at most one bit.
- Each segment differs in one bit. Then the first two have an equal half each.

Either way some bits are equal at known places and some segment differs in at most one bit. There are ten such
``KEYS``, each made of at least 21 equal bits and a codeword of 12 bits, so strangers hardly ever share one:

1. Equal fingerprints are joined first; only distinct ones go on, however many copies a text has.
2. Each fingerprint enters the buckets of its keys, up to six for each kind, one for each near codeword.
3. Members of a bucket are compared exactly. Only links that join two components leave a task, so a large cloud of
   near copies costs about one link each. Buckets above ``BLOCK_ROWS`` members are compared in pairs of blocks.

No link is missed, and none is kept that isn't within the distance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassaflow.llm.arrow import slices
from kassaflow.llm.golay import codeword_indices
from kassaflow.llm.shingles import words_of
from kassaflow.operators.components import connected_components
from kassaflow.operators.sequence import materialize

WIDTH = 3
SEED = 42
DIFFERING = 3
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and length


def _bits(first: int, length: int) -> int:
    return (1 << length) - 1 << first


def _key_kinds() -> list[tuple[int, int]]:
    """(bits that must be equal, segment that gives the codeword) of each kind of key."""
    kinds = [(_bits(*SEGMENTS[equal]), near) for equal in range(3) for near in range(3) if equal != near]
    halves = [[_bits(first, 11), _bits(first + 11, length - 11)] for first, length in SEGMENTS[:2]]
    return kinds + [(one | other, 2) for one in halves[0] for other in halves[1]]


KEYS = _key_kinds()
BLOCK_ROWS = 8192
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def fingerprint(text: str | None) -> int:
    """The 64-bit fingerprint of ``text``'s shingles of three words, repeats included.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A text of fewer words counts as one
    shingle; one without words, or null, has the fingerprint zero.
    """
    words = words_of(text)
    if not words:
        return 0
    whole = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    width = min(WIDTH, len(words))
    starts = np.r_[0, ends[:-1] + 1][:len(words) - width + 1]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(whole[a:b], SEED) for a, b in zip(starts.tolist(), ends[width - 1:].tolist())),
                         "<u8", len(starts))
    set_bits = np.zeros(64, np.int64)
    for first in range(0, len(hashes), 65536):
        octets = hashes[first:first + 65536].view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(batches):
    for part in slices(batches, "text"):
        prints = np.array([fingerprint(t) for t in part.column("text").to_pylist()], np.uint64)
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(prints.view(np.int64))],
                                         names=["doc_id", "fingerprint"])


def bucket_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each fingerprint (uint64) the buckets it enters, six for each kind of key, and which of them are used.

    The first of each six belongs to the nearest codeword.
    """
    near = [codeword_indices((prints >> np.uint64(first) & np.uint64(_bits(0, length))).astype(np.uint32))
            for first, length in SEGMENTS]
    keys, used = [], []
    for kind, (equal, segment) in enumerate(KEYS):
        codewords, known = near[segment]
        key = (prints & np.uint64(equal))[:, None] ^ (codewords + np.uint64((kind + 1) << 12)) * _ODD[0]
        key *= _ODD[1]
        keys.append(key ^ key >> np.uint64(32))
        used.append(known)
    return np.hstack(keys).view(np.int64), np.hstack(used)


def _buckets(batches):
    for batch in batches:
        for start in range(0, batch.num_rows, 4096):
            prints = batch.column("fingerprint").slice(start, 4096).to_numpy()
            keys, used = bucket_keys(prints.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys[used]), pa.array(np.repeat(prints, used.sum(axis=1)))],
                                             names=["bucket", "fingerprint"])


def joining_links(prints: np.ndarray) -> list[tuple[int, int]]:
    """Links between ``prints`` (uint64) within the distance, as few as hold each component together."""
    links, rest = [], prints
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            near = np.bitwise_count(rest ^ at) <= DIFFERING
            if near.any():
                found, rest = rest[near], rest[~near]
                links.extend((int(at), int(other)) for other in found)
                reached.extend(found)
    return links


def _links(batches):
    """Links within each run of rows with an equal ``group``."""
    held, held_group = [], None  # the last run, which the next batch may go on with
    for batch in batches:
        if not batch.num_rows:
            continue
        groups, prints = batch.column("group").to_numpy(), batch.column("fingerprint").to_numpy().view(np.uint64)
        cuts = np.flatnonzero(groups[1:] != groups[:-1]) + 1
        starts, ends = np.r_[0, cuts], np.r_[cuts, len(prints)]
        links = []
        if held and groups[0] != held_group:
            links += joining_links(np.concatenate(held))
            held = []
        if len(cuts):
            links += joining_links(np.concatenate([*held, prints[:ends[0]]]))
            for run in (np.flatnonzero(ends[1:-1] - starts[1:-1] > 1) + 1).tolist():
                links += joining_links(prints[starts[run]:ends[run]])
            held = []
        held.append(prints[starts[-1]:].copy())
        held_group = groups[-1]
        if links:
            yield _as_batch(links)
    if held:
        yield _as_batch(joining_links(np.concatenate(held)))


def _as_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    ends = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["one", "other"])


def _near_links(distinct: DataFrame) -> DataFrame:
    """``one, other``: links that hold together all distinct fingerprints within the distance of each other.

    Buckets are counted first. Few are crowded, so this small table is joined without moving the members, which are
    shuffled once: by bucket, or by pair of blocks in a crowded one.
    """
    members = materialize(distinct.select("fingerprint").mapInArrow(_buckets, "bucket long, fingerprint long"), "buckets")
    crowded = materialize(members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > BLOCK_ROWS),
                          "crowded_buckets")
    blocks = F.coalesce(F.ceil(F.col("size") / BLOCK_ROWS), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), blocks).cast("int")
    pair = F.xxhash64("bucket", F.least("own", "block"), F.greatest("own", "block"))
    return materialize(
        members.join(crowded, "bucket", "left").select("bucket", "fingerprint", "size", own.alias("own"),
                                                       F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"))
        .select(F.when(F.col("size").isNull(), F.col("bucket")).otherwise(pair).alias("group"), "fingerprint")
        .repartition("group").sortWithinPartitions("group").mapInArrow(_links, "one long, other long"), "links")


def simhash_groups(documents: DataFrame) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``documents``.

    ``fingerprint`` is the 64-bit fingerprint as a signed number. ``component_id`` is the smallest ``doc_id`` that
    can be reached over fingerprints at most ``DIFFERING`` bits apart. Texts without words, or null, share the
    fingerprint zero and are linked like all others. Repeated rows get repeated results; a null ``doc_id`` is never
    a group's name unless its group has no other. Only ``doc_id`` and ``text`` are read.
    """
    prints = materialize(documents.select("doc_id", "text").mapInArrow(_fingerprints, "doc_id long, fingerprint long"),
                         "fingerprints")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("lowest")), "distinct_fingerprints")
    links = _near_links(distinct)
    edges = links.select(F.col("one").alias("id"), F.col("one").alias("key")).union(
        links.select(F.col("other").alias("id"), F.col("one").alias("key")))
    component = connected_components(edges.select("id"), edges)
    linked = materialize(distinct.join(component, distinct["fingerprint"] == component["id"]).drop("id"), "linked")
    lowest = materialize(linked.groupBy("component").agg(F.min("lowest").alias("component_id")), "component_names")
    named = linked.join(lowest, "component").select("fingerprint", "component_id")
    names = materialize(distinct.join(named, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "lowest").alias("component_id")), "fingerprint_names")
    return prints.join(names, "fingerprint").select("doc_id", "fingerprint", "component_id")
