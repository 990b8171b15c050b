import random

from kassaflow.llm.near_duplicates import keep_one_of_each_group, near_duplicate_groups
from tests.llm.corpora import ODD_TEXTS, documents, words


def brute_force(texts):
    """Group names by comparing every pair of shingle sets, as strings."""
    sets = []
    for text in texts:
        w = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_groups_equal_all_pairs(spark):
    rng = random.Random(4)
    texts = list(ODD_TEXTS)
    for _ in range(25):
        base = words(rng, rng.choice([4, 20, 60, 200]))
        texts.append(" ".join(base))
        for _ in range(rng.choice([0, 1, 6])):  # copies with a few words changed, some below the threshold
            copy = list(base)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(len(copy))] = f"new{rng.random()}"
            texts.append("  ".join(copy).upper())
    rng.shuffle(texts)
    got = {r.doc_id: r for r in near_duplicate_groups(documents(spark, texts)).collect()}
    assert [got[i].component_id for i in range(len(texts))] == brute_force(texts)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_a_chain_in_one_large_group_stays_whole(spark):
    """Neighbours in the chain are linked, the ends are not, and all share most buckets."""
    rng = random.Random(5)
    base = words(rng, 120, 10 ** 6)
    texts = []
    for step in range(30):
        base = list(base)
        base[step * 4] = f"changed{step}"
        texts.append(" ".join(base))
    assert {r.component_id for r in near_duplicate_groups(documents(spark, texts)).collect()} == {0}


def test_filter_keeps_one_of_each_group_and_all_columns(spark):
    rows = documents(spark, ["a b c d e f", "A B C  D e f", None, "other words"])
    rows = rows.union(rows).withColumn("node", rows["lang"]).withColumn("text_key", rows["lang"])
    kept = keep_one_of_each_group(rows)
    assert kept.columns == rows.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]
    assert keep_one_of_each_group(rows.limit(0)).count() == 0
