"""Near-duplicate documents: circulant MinHash, banding, and exact Jaccard tests on full shingle sets.

Two documents are linked when the Jaccard similarity of their sets of five-word shingles
reaches the threshold; groups are the connected components of these links.

1. Every text is reduced to its set's digest, size and signature in one pass. Texts with equal
   sets form a class; from here on only one document of each class takes part, so thousands
   of exact copies cost no more than one.
2. The signature is cut into bands. Documents with an equal band share a bucket.
3. Each bucket's members are tested against its first one (the hub): as many tests as members,
   however large the bucket. What links is joined into components.
4. Buckets that still hold several components may hide links between non-hub members. Their
   members are compared in blocks, first by signature, then by full sets, and only links that
   join two components leave a task. No bucket is capped and no pair list is written.

A pair at the threshold shares none of the 32 bands of 4 coordinates with probability 5e-6;
more similar pairs are missed less often still.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassaflow.llm.arrow import groups, slices
from kassaflow.llm.shingles import BANDS, ROWS, WIDTH, band_keys, shingle_set, signatures
from kassaflow.operators.components import connected_components
from kassaflow.operators.sequence import materialize

PERCENT = 75
BLOCK_ROWS = 1024
_SIGNATURE = BANDS * ROWS
# Agreeing coordinates of a pair at the threshold: mean 96, deviation 4.9. Six deviations below, no link is lost.
_LEAST_AGREEING = int(_SIGNATURE * PERCENT / 100 - 6 * (_SIGNATURE * PERCENT / 100 * (1 - PERCENT / 100)) ** 0.5)


def _fingerprints(batches):
    for part in slices(batches, "text"):
        sets = [shingle_set(t) for t in part.column("text").to_pylist()]
        filled = [i for i, s in enumerate(sets) if len(s)]
        digests, marks, keys = [None] * len(sets), [None] * len(sets), [None] * len(sets)
        if filled:
            rows = signatures([sets[i] for i in filled])
            for i, row, own in zip(filled, rows, band_keys(rows)):
                digests[i] = xxhash.xxh3_128_digest(sets[i].tobytes())
                marks[i], keys[i] = row.tobytes(), own
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), part.column("text_key"), pa.array([len(s) for s in sets], pa.int64()),
             pa.array(digests, pa.binary()), pa.array(marks, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
            names=["doc_id", "text_key", "n_shingles", "set_key", "signature", "bands"])


def text_key():
    """A digest of the text as it stands; null counts as empty. With ``doc_id`` it names a row of documents."""
    return F.md5(F.coalesce("text", F.lit("")))



def _similar(a: np.ndarray, b: np.ndarray) -> bool:
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= PERCENT * (len(a) + len(b) - common)


def _tested(batches):
    """The (node, hub) pairs whose full sets reach the threshold."""
    last, last_set = None, None
    for part in slices(batches, "text"):
        kept = []
        hubs, texts = part.column("hub").to_pylist(), part.column("hub_text").to_pylist()
        for i, text in enumerate(part.column("text").to_pylist()):
            if hubs[i] != last:
                last, last_set = hubs[i], shingle_set(texts[i])
            kept.append(_similar(shingle_set(text), last_set))
        yield part.select(["node", "hub"]).filter(pa.array(kept, pa.bool_()))


def _plausible(batches):
    """The (node, hub) pairs whose signatures and set sizes allow a link."""
    for batch in batches:
        if batch.num_rows:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(-1, _SIGNATURE)
                    for c in ("signature", "hub_signature"))
            n, m = (batch.column(c).to_numpy() for c in ("n", "hub_n"))
            kept = ((a == b).sum(axis=1) >= _LEAST_AGREEING) & (100 * np.minimum(n, m) >= PERCENT * np.maximum(n, m))
            yield batch.select(["node", "hub"]).filter(pa.array(kept))


def _sides(table: pa.Table):
    """Row numbers of the two blocks that a task compares; the same rows twice for a block with itself."""
    own, one, two = (table.column(c).to_numpy() for c in ("block", "first", "second"))
    return np.flatnonzero(own == one[0]), np.flatnonzero(own == two[0])


def _with_partner(batches):
    """Bucket members that may link to a member of another component, each pair seen in its first common band."""
    for table in groups(batches, ["band", "first", "second"]):
        left, right = _sides(table)
        marks = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint32).reshape(-1, _SIGNATURE)
        component, n, place = (table.column(c).to_numpy() for c in ("component", "n", "place"))
        found = np.zeros(len(marks), bool)
        for start in range(0, len(left), 64):
            some = left[start:start + 64]
            equal = marks[some][:, None, :] == marks[right][None, :, :]
            first_band = equal.reshape(len(some), len(right), BANDS, ROWS).all(axis=3).argmax(axis=2)
            likely = ((equal.sum(axis=2) >= _LEAST_AGREEING) & (first_band == place[0])
                      & (component[some][:, None] != component[right][None, :])
                      & (100 * np.minimum(n[some][:, None], n[right]) >= PERCENT * np.maximum(n[some][:, None], n[right])))
            found[some] |= likely.any(axis=1)
            found[right] |= likely.any(axis=0)
        if found.any():
            yield from (table.select(["band", "first", "second", "block", "node", "component"])
                        .filter(pa.array(found)).to_batches())


def _joining_links(batches):
    """Links on full sets between different components of a block pair, as few as join them."""
    for table in groups(batches, ["band", "first", "second"]):
        left, right = _sides(table)
        nodes = table.column("node").to_pylist()
        sets = [shingle_set(t) for t in table.column("text").to_pylist()]
        sizes = np.array([len(s) for s in sets])
        codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
        of_right = np.concatenate([np.arange(e - s, e) for s, e in zip(sizes[right], np.cumsum(sizes)[right])])
        right_codes, right_starts = codes[of_right], np.cumsum(sizes[right]) - sizes[right]
        ends = np.cumsum(sizes)
        joined = table.column("component").to_numpy().copy()
        links = []
        for i in left:
            held = np.zeros(len(codes), bool)
            held[codes[ends[i] - sizes[i]:ends[i]]] = True
            common = np.add.reduceat(held[right_codes].astype(np.int64), right_starts)
            for j in right[100 * common >= PERCENT * (sizes[i] + sizes[right] - common)]:
                if joined[i] != joined[j]:
                    links.append((nodes[i], nodes[j]))
                    joined[joined == joined[j]] = joined[i]
        if links:
            yield pa.RecordBatch.from_pylist([{"node": a, "hub": b} for a, b in links],
                                             pa.schema([("node", pa.int64()), ("hub", pa.int64())]))


def _components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``node, component`` for the given nodes; a link's key is its hub, held by the hub itself as well."""
    edges = links.select(F.col("node").alias("id"), F.col("hub").alias("key")).union(
        links.select(F.col("hub").alias("id"), F.col("hub").alias("key")))
    return connected_components(nodes.select(F.col("node").alias("id")), edges).select(
        F.col("id").alias("node"), "component")


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """``doc_id, text_key, n_shingles, component_id, kept`` for every row of ``documents``.

    ``component_id`` is the smallest ``doc_id`` of the row's group, ``kept`` tells whether the row has it.
    A text without words, or null, has no shingles and a group of its own. Repeated rows get repeated
    results; a null ``doc_id`` is never a group's name unless its group has no other. Only ``doc_id`` and
    ``text`` are read; other columns of any name are ignored.
    """
    prints = materialize(
        documents.select("doc_id", text_key().alias("text_key"), "text").mapInArrow(
            _fingerprints, "doc_id long, text_key string, n_shingles long, set_key binary, signature binary, "
                           "bands array<long>").withColumn("row", F.monotonically_increasing_id()), "shingles")
    classes = materialize(prints.where("n_shingles > 0").groupBy("set_key").agg(F.min("row").alias("node")), "classes")
    nodes = materialize(
        prints.join(classes.select(F.col("node").alias("row")), "row", "left_semi").select(
            F.col("row").alias("node"), F.col("n_shingles").alias("n"), "signature", "bands", "doc_id", "text_key"),
        "nodes")
    marks = nodes.select("node", "n", "signature")

    members = nodes.select("node", F.posexplode("bands").alias("place", "band"))
    # This and other grouped sides are written before they are joined, so that Spark can split the join at a hot key.
    buckets = materialize(members.groupBy("band").agg(F.min("node").alias("hub"), F.count(F.lit(1)).alias("size"))
                          .where("size > 1"), "bucket_hubs")
    members = materialize(members.join(buckets, "band"), "buckets")

    texts = documents.select("doc_id", text_key().alias("text_key"), "text")

    def with_text(rows: DataFrame, label: str) -> DataFrame:
        """``node, text`` of the nodes in ``rows``, once each."""
        wanted = nodes.join(rows.select("node").distinct(), "node", "left_semi").select("node", "doc_id", "text_key")
        found = texts.join(wanted, texts["doc_id"].eqNullSafe(wanted["doc_id"])
                           & (texts["text_key"] == wanted["text_key"])).select("node", "text")
        return materialize(found.dropDuplicates(["node"]), label)

    pairs = (members.where("node != hub").select("node", "hub").distinct()
             .join(marks, "node")
             .join(marks.select(F.col("node").alias("hub"), F.col("n").alias("hub_n"),
                                F.col("signature").alias("hub_signature")), "hub")
             .mapInArrow(_plausible, "node long, hub long"))
    pairs = materialize(pairs, "pairs")
    text = with_text(pairs.select("node").union(pairs.select("hub")), "texts")
    links = materialize(
        pairs.join(text, "node").join(text.select(F.col("node").alias("hub"), F.col("text").alias("hub_text")), "hub")
        .mapInArrow(_tested, "node long, hub long"), "links")

    component = materialize(_components(nodes, links), "components")
    open_members = members.join(component, "node")
    mixed = open_members.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where(
        "low != high").select("band")
    blocks = F.ceil(F.col("size") / BLOCK_ROWS).cast("int")
    blocked = (open_members.join(mixed, "band", "left_semi").join(marks, "node")
               .withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
               .withColumn("first", F.least("block", "other")).withColumn("second", F.greatest("block", "other")))
    side = ["band", "first", "second"]
    likely = materialize(
        blocked.select(*side, "block", "place", "node", "component", "n", "signature")
        .repartition(*side).sortWithinPartitions(*side)
        .mapInArrow(_with_partner, "band long, first int, second int, block int, node long, component long"), "likely")
    more = (likely.join(with_text(likely, "texts"), "node").select(*side, "block", "node", "component", "text")
            .repartition(*side).sortWithinPartitions(*side)
            .mapInArrow(_joining_links, "node long, hub long"))
    links = links.union(materialize(more, "links"))
    component = materialize(_components(nodes, links), "components")

    named = (prints.select("doc_id", "text_key", "n_shingles", "set_key", "row")
             .join(classes, "set_key", "left").join(component, "node", "left"))
    named = materialize(named.select("doc_id", "text_key", "n_shingles", F.coalesce("component", "row").alias("group")),
                        "named")
    lowest = materialize(named.groupBy("group").agg(F.min("doc_id").alias("component_id")), "group_names")
    return named.join(lowest, "group").select(
        "doc_id", "text_key", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def keep_one_of_each_group(documents: DataFrame) -> DataFrame:
    """``documents`` without near-duplicates: of each group, the document with the smallest ``doc_id`` stays.

    Columns are unchanged. A row repeated in full is kept once.
    """
    kept = near_duplicate_groups(documents).where("kept").select(
        F.col("doc_id").alias("__id"), F.col("text_key").alias("__key")).distinct()
    return (documents.withColumn("__own", text_key())
            .join(kept, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__own") == F.col("__key")), "left_semi")
            .dropDuplicates(["doc_id", "__own"]).drop("__own"))
