import random

import numpy as np
import xxhash

from kassaflow.llm import simhash
from kassaflow.llm.golay import LENGTH, codeword_indices
from kassaflow.llm.jobs import simhash_duplicates
from kassaflow.llm.simhash import bucket_keys, joining_links, simhash_groups
from tests.llm.corpora import ODD_TEXTS, documents, words


def plain_fingerprint(text):
    w = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(w[i:i + 3]) for i in range(max(len(w) - 2, 1))] if w else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def near_copies(rng, count):
    texts = list(ODD_TEXTS)
    for _ in range(count):
        base = words(rng, rng.choice([3, 40, 300, 900]), 5000)
        for _ in range(rng.choice([1, 2, 8])):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = f"new{rng.random()}"
            texts.append("\t".join(copy).title())
    rng.shuffle(texts)
    return texts


def test_groups_equal_all_pairs(spark, scratch):
    texts = near_copies(random.Random(6), 60)
    docs = documents(spark, texts).withColumn("fingerprint", simhash.F.lit("a column of the same name"))
    docs.union(docs.where("doc_id < 5")).write.parquet(f"{scratch}/documents.parquet")
    got = simhash_duplicates(spark, scratch).collect()
    prints = [plain_fingerprint(t) for t in texts]
    groups = plain_groups(prints)
    assert 1 < len(set(groups)) < len(set(prints))  # some different fingerprints are linked
    assert len(got) == len(texts) + 5
    assert all((r.fingerprint, r.component_id) == (f"{prints[r.doc_id]:016x}", groups[r.doc_id]) for r in got)


def test_words_one_bit_apart_share_a_codeword():
    rng = np.random.default_rng(2)
    one = rng.integers(0, 1 << LENGTH, 20000).astype(np.uint32)
    other = one ^ (1 << rng.integers(0, LENGTH, len(one))).astype(np.uint32)
    near, used = codeword_indices(one)
    nearest, _ = codeword_indices(other)
    assert ((near == nearest[:, :1]) & used).any(axis=1).all()


def test_every_pair_within_the_distance_meets_in_a_bucket():
    rng = np.random.default_rng(3)
    one = rng.integers(0, 1 << 63, 20000, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    other = one.copy()
    for _ in range(3):
        other ^= np.uint64(1) << rng.integers(0, 64, len(one)).astype(np.uint64)
    visited, used = bucket_keys(one)
    nearest = bucket_keys(other)[0][:, ::6]
    assert (((visited[:, :, None] == nearest[:, None, :]) & used[:, :, None]).any(axis=(1, 2))).all()


def test_a_crowded_bucket_is_compared_in_blocks(spark, monkeypatch):
    """A chain in which only neighbours are linked, with buckets split far below their usual size."""
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 4)
    prints = [(1 << 3 * step) - 1 for step in range(21)]
    distinct = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    links = {frozenset(r) for r in simhash._near_links(distinct).collect()}
    assert links == {frozenset(pair) for pair in zip(prints, prints[1:])}


def test_few_links_hold_a_cloud_together():
    cloud = np.array([1 << a | 1 << b for a in range(40) for b in range(a)], np.uint64)
    assert len(joining_links(cloud)) == len(cloud) - 1


def test_empty_table(spark):
    assert simhash_groups(documents(spark, [])).collect() == []
