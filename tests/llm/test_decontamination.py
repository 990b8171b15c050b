import random

import numpy as np
import pytest

from kassaflow.llm.decontamination import Windows, find_passages, remove_passages, words_of
from kassaflow.llm.fm_index import FMIndex, suffix_order
from tests.llm.corpora import ODD_TEXTS, documents, words


def brute_force(text, items, width=10):
    doc = words_of(text)
    hit, found = set(), set()
    for item, item_text in items:
        w = words_of(item_text)
        for s in range(max(len(w) - width, 0) + 1 if w else 0):
            window = w[s:s + width]
            for p in range(len(doc) - len(window) + 1):
                if doc[p:p + len(window)] == window:
                    hit.update(range(p, p + len(window)))
                    found.add(str(item))
    return len(doc), hit, sorted(found)


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(1)
    text = np.r_[rng.integers(0, 4, 3000), np.ones(200, int), 0]
    patterns = np.array([[-1, -1, 1], [1, 2, 3], [-1, 2, 1], [1, 1, 1], [3, 3, 9]])
    number, place = FMIndex(text).search(patterns)
    want = {(i, p) for i, row in enumerate(patterns) for w in [row[row >= 0]] for p in range(len(text) - len(w) + 1)
            if (text[p:p + len(w)] == w).all()}
    assert len(number) == len(want) and set(zip(number.tolist(), place.tolist())) == want
    assert sorted(suffix_order(text)) == list(range(len(text)))


@pytest.mark.parametrize("block_bytes", [16_000_000, 300])
def test_passages_equal_a_plain_search(spark, monkeypatch, block_bytes):
    monkeypatch.setattr("kassaflow.llm.decontamination.BLOCK_BYTES", block_bytes)
    rng = random.Random(6)
    items = [(i, " ".join(words(rng, rng.choice([3, 10, 25])))) for i in range(12)] + [(99, None), (98, "?!"), (3, "a b c")]
    texts = list(ODD_TEXTS)
    for _ in range(40):
        parts = [" ".join(words(rng, rng.randrange(30)))]
        for _ in range(rng.randrange(3)):
            passage = (items[rng.randrange(12)][1]).split()
            cut = rng.randrange(len(passage))
            parts += [", ".join(passage[cut // 3:]).upper(), " ".join(words(rng, 5))]
        texts.append(" ".join(parts))
    texts += texts[-3:]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r for r in find_passages(documents(spark, texts), benchmark).collect()}
    for i, text in enumerate(texts):
        n, hit, found = brute_force(text, items)
        assert (got[i].n_words, got[i]["items"]) == (n, found)
        assert {p for s in got[i].spans for p in range(s.start, s.end)} == hit
    assert any(r.spans for r in got.values())


def test_shards_cut_inside_a_text_lose_nothing(monkeypatch):
    monkeypatch.setattr("kassaflow.llm.decontamination.SHARD_WORDS", 7)
    item = "a b c d e f g h i j k"
    (hit, found), _ = Windows([("1", item)]).search(["x y z " + item + " q", "a b"])
    assert hit.tolist() == [False] * 3 + [True] * 11 + [False] and found == {"1"}


@pytest.mark.parametrize("block_bytes", [16_000_000, 40])
def test_removal_cuts_only_the_passage(spark, monkeypatch, block_bytes):
    monkeypatch.setattr("kassaflow.llm.decontamination.BLOCK_BYTES", block_bytes)
    passage = "one two three four five six seven eight nine ten eleven"
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    rows = documents(spark, [f"Before, it. {passage.title()}! After it.", "clean  text ", None, passage, ""])
    left = {r.doc_id: r for r in remove_passages(rows, benchmark).collect()}
    assert left[0].text == "Before, it.\n! After it." and left[0].n_chars == len(left[0].text)
    assert left[1].text == "clean  text " and left[2].text is None and left[4].text == "" and 3 not in left
    assert remove_passages(rows, benchmark).columns == rows.columns
    assert remove_passages(rows, benchmark.limit(0)).count() == 5
    assert find_passages(rows.limit(0), benchmark).count() == 0
