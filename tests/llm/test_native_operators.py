import collections
import random
import re

import xxhash
from pyspark.sql import functions as F

from kassaflow.llm import license_texts
from kassaflow.llm.licenses import find_licenses
from kassaflow.llm.sharding import shuffle_into_shards, write_shards
from kassaflow.llm.winnowing import (GRAM, WINDOW, compare_with_next, edited_fingerprint, fingerprint, lasting_hashes,
                                     likeness)
from tests.llm.corpora import ODD_TEXTS, documents, words


def test_shards_hold_every_row_once_in_equal_numbers(spark, scratch):
    rows = documents(spark, ODD_TEXTS * 7 + ["same"] * 30).withColumn("slot", F.lit("old"))
    rows = rows.union(rows.where("doc_id = 5"))
    sharded = shuffle_into_shards(rows, shards=4, bucket_bytes=2000)
    got = sharded.collect()
    assert collections.Counter((r.doc_id, r.text) for r in got) == collections.Counter(
        (r.doc_id, r.text) for r in rows.collect())
    slots = collections.defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == [0, 1, 2, 3]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert [r.doc_id for r in sorted(got, key=lambda r: (r.shard, r.slot))] != sorted(r.doc_id for r in got)
    write_shards(sharded, scratch + "/shards")
    assert spark.read.parquet(scratch + "/shards").count() == len(got)
    assert shuffle_into_shards(rows.limit(0)).count() == 0


def test_license_phrases_and_statements_equal_a_plain_search(spark):
    phrases = {"mit license": "mit", "cc by": "cc-by"}
    templates = [("one", "alpha beta gamma delta epsilon"), ("two", "the mit license of alpha")]
    rng = random.Random(8)
    texts = list(ODD_TEXTS) + ["x CC-BY y\ncc  by MIT\nLicense", "permit license", "mit licenses"]
    pool = "alpha beta gamma delta epsilon the mit license of cc by w1 w2 w3".split()
    texts += ["\n".join(" ".join(rng.choices(pool, k=rng.randrange(9))) for _ in range(4)) for _ in range(60)]
    got = {r.doc_id: r for r in find_licenses(documents(spark, texts), phrases, templates).collect()}

    def split(text):
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)

    for i, text in enumerate(texts):
        w = split(text)
        places = sorted((p, label) for phrase, label in phrases.items() for p in range(len(w)) if w[p:p + 2] == phrase.split())
        best = {}
        for start in range(len(w)):  # windows of 5 / 0.8 words, rounded up
            for n, (label, t) in enumerate(templates):
                part = len(set(t.split()) & set(w[start:start + 7])) / 5
                if part >= 0.8:
                    best[n, label] = max(part, best.get((n, label), 0))
        assert got[i].n_words == len(w)
        assert [(p.start, p.label) for p in got[i].places] == places
        assert sorted((m.label, m.containment) for m in got[i].matches) == sorted((k[1], v) for k, v in best.items())
    assert find_licenses(documents(spark, []), phrases, templates).count() == 0


def template_labels(spark, texts):
    found = find_licenses(documents(spark, list(texts))).collect()
    return {texts[r.doc_id]: {m.label for m in r.matches} for r in found}


def test_wrapped_license_notices_are_found(spark):
    texts = {
        "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy": {"mpl"},
        "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated "
        "documentation files (the \"Software\"), to deal\nin the Software without restriction, including": {"mit"},
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that "
        "the following conditions\nare met:": {"bsd"},
        "Copyright (c) 2020 A. Person\n" + license_texts.ISC: {"isc"},
        license_texts.MIT[200:] + " " + "more words " * 50: {"mit"},  # without its opening sentence
        "more words " * 50 + license_texts.BSD[150:].replace("\n", "\n * "): {"bsd"},
    }
    assert template_labels(spark, list(texts)) == texts


def test_license_notices_get_no_label_of_a_similar_license(spark):
    texts = {
        "Licensed under the GNU General Public License, version 2.0": set(),
        "Released under the Apache License": set(),
        "Licensed under CC BY 4.0": set(),
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation": {"gpl"},
        "This work is licensed under a Creative Commons Attribution 4.0 International License": {"cc-by"},
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": {"cc-by-sa"},
        "This work is licensed under a Creative Commons\nAttribution-NoDerivatives 4.0 International License": {"cc-by-nd"},
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": {"cc-by-nc"},
        "It was released in May. Many people under the age of ten like the film, which got no license, with MIT staff": set(),
    }
    assert template_labels(spark, list(texts)) == texts


def test_winnowing_keeps_the_lowest_hash_of_every_window(spark):
    rng = random.Random(9)
    texts = [" ".join(words(rng, n, 30)) for n in (1, 3, 4, 5, 11, 12, 90)] + ODD_TEXTS + ["ab" * 200, "🙂x🙂🙂" * 40]
    for gram, window in ((GRAM, WINDOW), (3, 7), (5, 1)):
        rows = documents(spark, texts).select("doc_id", fingerprint(F.col("text"), gram, window).alias("kept")).collect()
        grams = [[t[i:i + gram] for i in range(max(len(t) - gram, 0) + 1)] if t else [] for t in (t or "" for t in texts)]
        for row in rows:
            # XXH64 with Spark's seed, as a signed number; compared by its first 36 bits.
            every = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams[row.doc_id]]
            every = [h - (1 << 64) if h >> 63 else h for h in every]
            want = sorted({min(range(s, min(s + window, len(every))), key=lambda i: (every[i] >> 28, -i))
                           for s in range(max(len(every) - window, 0) + 1)}) if every else []
            assert [(k.place, k.hash) for k in row.kept] == [(i, every[i]) for i in want]


def test_an_edited_end_leaves_the_fingerprint_before_it(spark):
    rng = random.Random(4)
    starts = ["".join(rng.choices(letters, k=n)) for letters in ("ab", "abcdefgh \U0001F600é", "a") for n in (0, 3, 9, 10, 11, 12, 40, 300)]
    rows = [(start, start + rng.choice(("", "a", "ba" * 9)), start + end) for start in starts for end in ("", "b", "aab" * 20)]
    text, edited, same = F.col("text"), F.col("edited"), F.char_length("start")
    got = (spark.createDataFrame(rows, "start string, text string, edited string").withColumn("kept", fingerprint(text, 4, 7))
           .select("start", lasting_hashes(F.col("kept"), same, 4, 7).alias("lasting"), "kept", "edited")
           .select("start", "lasting", fingerprint(edited, 4, 7)["hash"].alias("whole"), edited_fingerprint(
               edited, same, F.col("kept.hash"), F.col("lasting"), 4, 7).alias("joined")).collect())
    assert all(r.joined == r.whole for r in got)
    assert all(r.lasting > 40 for r in got if len(r.start) == 300)  # so the long unchanged start isn't hashed again


def test_fingerprints_find_moved_passages_and_outlast_typos(spark):
    rng = random.Random(4)
    text = "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(4000))  # random characters, made up for this test
    spaced = " ".join(words(rng, 600))
    typos = spaced[:700] + "#" + spaced[701:1500] + spaced[1502:]
    rows = documents(spark, [text, "\u4E00" + text, "w1 w2 " + text[205:605], spaced, typos])
    same, moved, part, whole, changed = (
        {h.hash for h in r.kept} for r in rows.orderBy("doc_id").select(fingerprint(F.col("text")).alias("kept")).collect())
    assert len(same & moved) > 0.9 * len(same) and len(same & part) > 5 and len(whole & changed) > 0.8 * len(whole)


def test_each_document_meets_the_next_by_id(spark):
    texts = ["a b c d e f g h", None, "", "x y z", "same text here", "same text here"]
    rows = documents(spark, texts).orderBy(F.desc("doc_id"))
    got = {r.doc_id: r for r in compare_with_next(rows).withColumn("near", likeness(F.col("hashes"), F.col("next_hashes"))).collect()}
    for i, text in enumerate(texts):
        text, following = text or "", texts[(i + 1) % len(texts)] or ""
        quarter = len(text) // 4
        assert got[i].edited_text == text[:len(text) - quarter] + following[:quarter]
    assert got[1].near == 1 and got[4].near == 1 and got[3].near == 0
    assert compare_with_next(rows.union(rows)).count() == 12
    assert compare_with_next(rows.limit(0)).count() == 0
