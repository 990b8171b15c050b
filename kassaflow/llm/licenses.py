"""Licence statements in documents, with DataFrame functions only.

Two searches run over whole texts. Phrases are found wherever their words stand consecutively. Templates are
found by an exact set-similarity join with all windows of consecutive words, across line breaks too: a window is
at most 1 / ``CONTAINMENT`` times as long as the template, contains at least ``CONTAINMENT`` of its distinct words
and has the words that tell its licence from others. For the join, words are ordered by how many documents hold
them, rarest first. A window can only match if it has a word of the template's prefix, so only the surroundings
of such words are compared, in documents that hold enough words of some template. The word's position in that order
bounds the match: taken as the rarest common word, it leaves only the template's words from there on, and enough of
those must stand around it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassaflow.llm import license_texts
from kassaflow.operators.sequence import materialize

CONTAINMENT = 0.8
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Statements and short texts of common licences, some with a pattern for the words that tell them from other licences.
TEMPLATES = [
    ("apache", "Licensed under the Apache License, Version 2.0", r"\bapache\b"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation", r"\bgnu general public\b"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3",
     r"\bgnu general public\b"),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
             "Lesser General Public License as published by the Free Software Foundation",
     r"\b(lesser|library) general public\b"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the Software), to deal in the Software without restriction"),
    ("mit", "Released under the MIT License", r"\bmit\b"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
     r"\bmozilla\b"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License",
     r"\battribution\b(?! (?:non|share ?alike|no ?deriv))"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
     r"\battribution share ?alike\b"),
    ("cc-by-nd", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
     r"\battribution no ?deriv"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
     r"\battribution non ?commercial 4"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", r"\bby nc\b"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights "
            "to this work"),
    ("mit", license_texts.MIT),
    ("isc", license_texts.ISC),
    ("bsd", license_texts.BSD),
]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of ``text`` in order, A-Z lower-cased."""
    return F.filter(F.split(F.translate(text, _UPPER, _LOWER), _GAP), lambda w: w != "")


def _places(words: Column, phrase: str, label: str) -> Column:
    """A struct (start, label) for each word at which ``phrase`` starts."""
    own = phrase.split()
    whole = F.array(*map(F.lit, own))
    return F.filter(
        F.transform(words, lambda w, i: F.when(
            (w == own[0]) & (F.slice(words, i + 1, len(own)) == whole),
            F.struct(i.cast("long").alias("start"), F.lit(label).alias("label")))), lambda place: place.isNotNull())


def find_licenses(documents: DataFrame, phrases: dict[str, str] | None = None,
                  templates: list[tuple[str, ...]] | None = None, containment: float = CONTAINMENT) -> DataFrame:
    """``doc_id, n_words, places, phrase_labels, matches`` for every row of ``documents``.

    ``places`` has a struct (start, label) for each phrase found, ``matches`` a struct (label, containment) for each
    template that some window contains, with the number of the line where it starts. Both are empty where nothing is found and for null
    texts. Repeated rows give repeated results; other columns are ignored. Phrases and templates are parameters
    of the job: a few hundred at most, not data.
    """
    phrases = PHRASES if phrases is None else phrases
    templates = TEMPLATES if templates is None else templates
    spark = documents.sparkSession
    sets = spark.range(1).select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("template"), F.lit(label).alias("label"), F.array_distinct(words_of(F.lit(text))).alias("words"),
                 F.size(words_of(F.lit(text))).alias("length"), F.lit("".join(pattern)).alias("pattern"))
        for i, (label, text, *pattern) in enumerate(templates)])).alias("t")).select("t.*").collect()
    vocabulary = F.array(*map(F.lit, sorted({w for t in sets for w in t.words})))
    needed = {t.template: math.ceil(containment * len(t.words)) for t in sets}
    spans = {t.template: math.ceil(t.length / containment) for t in sets}
    maybe = "(?i)" + "|".join(_GAP.join(p.split()) for p in phrases)

    text = F.coalesce("text", F.lit(""))
    found = F.when(text.rlike(maybe), F.array_sort(F.concat(*[
        _places(F.col("words"), phrase, label) for phrase, label in phrases.items()]))).otherwise(F.array().cast("array<struct<start:long,label:string>>"))
    hopeful = F.lit(False)
    for t in sets:
        hopeful |= F.size(F.array_intersect("held", F.array(*map(F.lit, t.words)))) >= needed[t.template]
    read = materialize(
        documents.select("doc_id", text.alias("text"), words_of(text).alias("words"))
        .select("doc_id", "text", F.size("words").cast("long").alias("n_words"), found.alias("places"),
                F.array_intersect(vocabulary, F.col("words")).alias("held"))
        .withColumn("text", F.when(hopeful, F.col("text"))).withColumn("row", F.monotonically_increasing_id()), "license_texts")

    # At most one count for each word of the templates.
    counts = {r.word: r.n for r in read.select(F.explode("held").alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    order = {w: i for i, w in enumerate(sorted({w for t in sets for w in t.words}, key=lambda w: (counts.get(w, 0), w)))}
    prefixes = []
    for t in sets:
        ranked = sorted(t.words, key=order.__getitem__)
        prefixes += [(word, t.template, t.label, needed[t.template], spans[t.template], t.pattern, ranked, ranked[position:])
                     for position, word in enumerate(ranked[:len(ranked) - needed[t.template] + 1])]
    reaches: dict[str, int] = {}  # the longest window that each word can open a match in
    for word, _, _, _, span, *_ in prefixes:
        reaches[word] = max(span, reaches.get(word, 0))
    reach_of = F.create_map(*[F.lit(x) for pair in reaches.items() for x in pair])
    prefixes = F.broadcast(spark.createDataFrame(
        prefixes, "word string, template int, label string, needed int, span int, pattern string, "
                  "template_words array<string>, words_from_here array<string>"))

    numbered = F.flatten(F.transform(F.split("text", "\n"), lambda line, i: F.transform(
        words_of(line), lambda w: F.struct(w.alias("word"), i.alias("line")))))

    def around(w: Column, i: Column) -> Column:
        """The words that can share a window with word ``i``, and its place among them, from 1."""
        longest = reach_of[w["word"]]
        first = F.greatest(i + 2 - longest, F.lit(1))
        return F.when(w["word"].isin(list(reaches)), F.struct(
            w["word"].alias("word"), (i + 2 - first).alias("place"), F.slice("words", first, 2 * longest - 1).alias("near")))

    def window(start: Column) -> Column:
        part = F.slice("near.word", start, F.col("span"))
        told = (F.col("pattern") == "") | F.regexp_like(F.array_join(part, " "), F.col("pattern"))
        return F.struct(F.when(told, F.size(F.array_intersect(part, F.col("template_words")))).otherwise(0).alias("common"),
                        start.alias("start"))

    first = F.greatest(F.col("place") - F.col("span") + 1, F.lit(1))
    reach = F.slice("near.word", first, F.col("place") - first + F.col("span"))
    matches = (read.where("text is not null").select("row", numbered.alias("words"))
               .select("row", F.explode(F.filter(F.transform("words", around), lambda x: x.isNotNull())).alias("own"))
               .select("row", "own.*").join(prefixes, "word")
               .where(F.size(F.array_intersect(reach, F.col("words_from_here"))) >= F.col("needed"))
               # A window that opens with another word holds no more of the template than the next one that doesn't.
               .withColumn("best", F.array_max(F.transform(F.filter(
                   F.sequence(first, F.col("place")),
                   lambda start: F.array_contains("template_words", F.get("near.word", start - 1))), window)))
               .where(F.col("best.common") >= F.col("needed"))
               .select("row", "label", "template", (F.col("best.common") / F.size("template_words")).alias("containment"),
                       F.get("near", F.col("best.start") - 1)["line"].alias("line"))
               .groupBy("row", "template", "label").agg(F.max("containment").alias("containment"), F.min("line").alias("line"))
               .groupBy("row").agg(F.collect_list(F.struct("label", "containment", "line")).alias("matches")))
    return read.join(matches, "row", "left").select(
        "doc_id", "n_words", "places", F.array_sort(F.array_distinct(F.transform("places", lambda p: p["label"]))).alias("phrase_labels"),
        F.coalesce("matches", F.array().cast("array<struct<label:string,containment:double,line:int>>")).alias("matches"))
