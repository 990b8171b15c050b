"""Every column that the text-corpus jobs return, against plain Python over odd texts and repeated rows."""

import base64
import collections
import hashlib
import math
import os
import random
import re
import zlib

import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kassaflow.llm import jobs
from tests.llm.corpora import ODD_TEXTS, documents, words
from tests.llm.test_decontamination import brute_force

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ITEMS = [(7, "one two three four five six seven eight nine ten eleven"), (12, "short item"), (30, None), (41, "?!")]
PAGE = ("<html><body><nav><a href='/'>Home</a> <a href='/b'>More</a></nav><article><h1>Title &amp; more</h1><p>The first "
        "paragraph of the article is long enough to be read, and it has the words of a text.</p></article></body></html>")
# Columns that tables may carry besides, named like the jobs' own.
CLASHING = {"score": "a", "n_words": "b", "shard": "c", "slot": "d", "spans": "e", "items": "f", "row": "g", "key": "h",
            "words": "i", "component_id": "j", "kept": "k", "digest": "l", "n_tokens": "m", "toxicity": "n", "size": "o",
            "held": "p", "places": "q", "fingerprint": "r", "position": "s", "toxic": "t", "content_key": "u"}


def plain_lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def fold(doc_id, divisor):
    return zlib.crc32(str(doc_id).encode()) % divisor


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(12)
    long = " ".join(words(rng, 3000))
    return ODD_TEXTS + [" ".join(words(rng, rng.randrange(80))) for _ in range(40)] + [
        "under the MIT License, or CC-BY, or the Apache\nLicense", "x " + ITEMS[0][1].upper() + " y short, item", long, long + " end"]


def write_tables(spark, folder, rows, items, pages):
    for name, value in CLASHING.items():
        rows = rows.withColumn(name, F.lit(value))
    rows.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    rows.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic")).write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("text", F.lit("old")).write.parquet(
        f"{folder}/pages.parquet")
    return folder


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    rows = documents(spark, texts)
    return write_tables(spark, str(tmp_path_factory.mktemp("tables")), rows.union(rows.where("doc_id in (0, 8, 20)")), ITEMS,
                        [(1, "u", PAGE), (2, "v", None), (2, "v", None), (3, None, "")])


@pytest.fixture()
def rows_of(spark, folder, texts):
    """The rows of a job by ``doc_id``; repeated documents must have repeated, equal rows."""
    def run(job):
        rows = job(spark, folder).collect()
        assert collections.Counter(r.doc_id for r in rows) == collections.Counter([*range(len(texts)), 0, 8, 20])
        return {r.doc_id: r for r in rows}, rows
    return run


def test_language_model_scores(rows_of, texts):
    got, _ = rows_of(jobs.language_model_scores)
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", plain_lower(t)), None] for t in texts]
    counts = collections.Counter(w for i in [*range(len(texts)), 0, 8, 20] if fold(i, 7) != 2 for w in tokens[i])
    total = counts.total()
    for i, own in enumerate(tokens):
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            fold(i, 7) == 2, len(own), sum(counts[w] > 0 for w in own), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own), rel_tol=1e-9)
        assert math.isfinite(r.score) and r.score < 0


def test_near_duplicates(rows_of, texts):
    got, _ = rows_of(jobs.near_duplicates)
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", plain_lower(t))
        sets.append({tuple(w[i:i + 5]) for i in range(max(len(w) - 5, 0) + 1)} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                old, new = sorted((group[i], group[j]), reverse=True)
                group = [new if g == old else g for g in group]
    assert [(got[i].n_shingles, got[i].component_id, got[i].kept) for i in range(len(texts))] == [
        (len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group))]
    assert group[-1] == len(texts) - 2


def test_benchmark_leaks(rows_of, texts):
    got, _ = rows_of(jobs.benchmark_leaks)
    for i, text in enumerate(texts):
        n, hit, found = brute_force(text, ITEMS)
        assert tuple(got[i])[1:] == (n, len(hit), len(found), sha(",".join(found)), bool(hit))
    assert any(r.contaminated for r in got.values())


def test_toxicity_scores(rows_of):
    got, _ = rows_of(jobs.toxicity_scores)
    for i, r in got.items():
        assert r.held_out == (fold(i, 5) == 0) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5)


def test_shards(rows_of, texts):
    got, rows = rows_of(jobs.shards)
    slots = collections.defaultdict(list)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(data) + 1, zlib.crc32(data), "rows", None)
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_license_scan(rows_of, texts):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    got, _ = rows_of(jobs.license_scan)
    for i, text in enumerate(texts):
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", plain_lower(text))
        places = [(p, label) for phrase, label in phrases.items() for p in range(len(w))
                  if w[p:p + len(phrase.split())] == phrase.split()]
        starts = [p for p, _ in places] or [None]
        r = got[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(w), len(places), min(starts), max(starts))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) or not r.base_labels
        assert r.labels == ",".join(sorted(set(r.labels.split(",")))) and 0 <= r.score <= 1
    assert got[50].base_labels == "apache,cc-by,mit"


def test_byte_bpe_codes(rows_of, texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    coder = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    got, _ = rows_of(jobs.byte_bpe_codes)
    for i, text in enumerate(texts):
        ids = coder.encode_ordinary(text or "")
        assert tuple(got[i])[1:4] == (len(ids), sha(b"".join(x.to_bytes(4, "little") for x in ids)), sha(text or ""))


def test_token_counts(rows_of, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library.no_truncation()
    library.no_padding()
    got, _ = rows_of(jobs.token_counts)
    for i, text in enumerate(texts):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (got[i].n_bytes, got[i].n_tokens, got[i].over_limit) == (len((text or "").encode()), n, n > 2048)
    assert got[len(texts) - 1].over_limit


def test_fingerprints(rows_of, texts):
    got, _ = rows_of(jobs.fingerprints)

    def near(a, b):
        a, b = set(a.split()), set(b.split())
        return len(a & b) / len(a | b) if a | b else 1

    for i, text in enumerate(texts):
        following = (i + 1) % len(texts)
        text, quarter = text or "", len(text or "") // 4
        edited = text[:len(text) - quarter] + (texts[following] or "")[:quarter]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), sha(edited))
        assert math.isclose(got[i].near_edited, near(got[i].fingerprint, got[i].edited_fingerprint))
        assert math.isclose(got[i].near_next, near(got[i].fingerprint, got[following].fingerprint))
        if edited == text:
            assert got[i].fingerprint == got[i].edited_fingerprint


def test_main_texts(spark, folder):
    got = sorted(map(tuple, jobs.main_texts(spark, folder).select("page_id", "url", "text", "n_chars").collect()), key=str)
    article = "Title & more\nThe first paragraph of the article is long enough to be read, and it has the words of a text."
    assert got == [(1, "u", article, len(article)), (2, "v", "", 0), (2, "v", "", 0), (3, None, "", 0)]


@pytest.mark.parametrize("job", [
    jobs.language_model_scores, jobs.near_duplicates, jobs.benchmark_leaks, jobs.toxicity_scores, jobs.shards, jobs.license_scan,
    jobs.byte_bpe_codes, jobs.main_texts, jobs.fingerprints, jobs.token_counts, jobs.simhash_duplicates, jobs.benchmark_search])
def test_empty_tables_give_empty_results(spark, scratch, job):
    assert job(spark, write_tables(spark, scratch, documents(spark, []), [], [])).collect() == []
