import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from kassaflow.llm import ranked_search
from kassaflow.llm.jobs import benchmark_search
from kassaflow.llm.ranked_search import build_index, compress, decompress, search
from tests.llm.corpora import ODD_TEXTS, documents, words

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_ranking(docs, query, k=20):
    """All documents scored one by one."""
    terms = [(i, Counter(plain_terms(t))) for i, t in docs]
    sizes = [sum(c.values()) for _, c in terms]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    held = Counter(t for _, c in terms for t in c)
    scored = []
    for (i, c), size in zip(terms, sizes):
        norm = 100 - 25 + 25 * size * n // total if total else 0
        score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 12 * norm))
                    for t in plain_terms(query) if c[t])
        if score:
            scored.append((-score, i))
    return [(rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k], 1)]


def corpus(rng, count):
    texts = list(ODD_TEXTS) + ["w1 w2", "w1 w2", "W1-w2"]
    texts += [" ".join(words(rng, rng.choice([1, 5, 60, 400]), 300)) for _ in range(count)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("shard_bytes,block", [(8_000_000, 128), (5_000, 4)])
def test_equals_scoring_every_document(spark, scratch, monkeypatch, shard_bytes, block):
    monkeypatch.setattr(ranked_search, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(ranked_search, "BLOCK", block)
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 2_000)
    rng = random.Random(8)
    texts = corpus(rng, 300)
    queries = {f"q{i}": " ".join(words(rng, rng.choice([1, 3, 30]), 300)) for i in range(40)}
    queries |= {"repeats": "w1 w1 w1 w2", "odd": "日本語 x?É", "none": "?!", "null": None, "unknown": "nowhere"}
    documents(spark, texts).withColumn("shard", ranked_search.F.lit("x")).repartition(3).write.parquet(
        f"{scratch}/documents.parquet")
    spark.createDataFrame(list(queries.items()), "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = {}
    for r in benchmark_search(spark, scratch).collect():
        got.setdefault(r.item_id, []).append((r["rank"], r.doc_id, r.score))
    for item, query in queries.items():
        assert sorted(got.get(item, [])) == plain_ranking(list(enumerate(texts)), query), item


def test_few_blocks_are_read_once_the_threshold_is_high(spark):
    """Common terms alone can't reach the best scores, so most of their blocks stay compressed."""
    rng = random.Random(9)
    texts = [" ".join(["the", "of", *words(rng, 30, 3000)]) for _ in range(3000)]
    texts += ["rare gem the of"] * 5
    table = build_index(documents(spark, texts)).where("term in ('', 'the', 'of', 'rare', 'gem')").orderBy(
        "shard", "term", "last").toArrow()
    shard = ranked_search.Shard(table.filter(ranked_search.pa.compute.equal(table["shard"], table["shard"][-1])))
    bounds = {"rare": 9_000, "gem": 9_000, "the": 1, "of": 1}
    query = [(t, w, w * 1_000_000) for t, w in bounds.items()]
    best = shard.best(query, 5, 5_000_000_000)
    assert [place for place, _ in best] == sorted(place for place, _ in best) and len(best) == 5
    assert len(shard.read) < len(shard.last) / 3


def test_repeated_rows_and_ids(spark):
    docs = spark.createDataFrame([(5, "a b"), (5, "a b"), (None, "a b"), (3, "a b"), (9, "c")], "doc_id long, text string")
    queries = spark.createDataFrame([("q", "a"), ("q", "a"), (None, "c")], "item_id string, text string")
    got = search(build_index(docs), queries).collect()
    assert Counter((r.item_id, r["rank"], r.doc_id) for r in got) == Counter(
        {("q", 1, 3): 2, ("q", 2, 5): 2, ("q", 3, 5): 2, ("q", 4, None): 2, (None, 1, 9): 1})


def test_empty_tables(spark):
    docs, queries = documents(spark, ["a"]), spark.createDataFrame([("q", "a")], "item_id string, text string")
    assert search(build_index(docs.limit(0)), queries).collect() == []
    assert search(build_index(docs), queries.limit(0)).collect() == []


def test_numbers_survive_compression():
    numbers = np.array([0, 1, 127, 128, 16383, 16384, 2 ** 40, 5], np.int64)
    data, ends = compress(numbers)
    assert (decompress(data.tobytes()) == numbers).all() and ends[-1] == len(data)
