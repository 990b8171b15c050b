"""Document fingerprints by winnowing, with DataFrame functions only.

Every ``GRAM`` consecutive characters of a text have a hash. Of every ``WINDOW`` consecutive hashes the smallest is
kept, the rightmost on ties. Two texts that share ``GRAM + WINDOW - 1`` characters in a row therefore share at least
one kept hash, whatever stands before them and whether or not the text has spaces.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassaflow.operators.sequence import with_position

GRAM = 16
WINDOW = 64

_PLACE = (1 << 28) - 1  # the bits of a mark that tell its place; a row's array of hashes is never longer


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _mark(own: Column, place: Column) -> Column:
    """Marks compare like the hashes, by their first 36 bits, and the rightmost of equal ones is the smallest."""
    return own.bitwiseAND(F.lit(~_PLACE)).bitwiseOR(F.lit(_PLACE) - place)


def _place_of(mark: Column) -> Column:
    return (F.lit(_PLACE) - mark.bitwiseAND(F.lit(_PLACE))).cast("int")


def _lowest(marks: Column, window: int) -> Column:
    """The smallest of every ``window`` consecutive marks; fewer marks than that are one window."""
    covered = 1

    def spread(own: Column) -> Column:
        return F.transform(own, lambda mark, i: F.least(mark, *[F.get(own, i + step) for step in steps]))

    while covered < window:  # each pass joins up to four of the stretches covered so far
        steps = sorted({min(n * covered, window - covered) for n in (1, 2, 3)})
        marks = _let(marks, spread)
        covered += steps[-1]
    return _let(marks, lambda own: F.slice(own, 1, F.greatest(F.size(own) - window + 1, F.lit(1))))


def fingerprint(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """The kept hashes of ``text`` in order, as structs (hash, place); place is the gram's first character, from 0.

    A text of fewer characters than a gram has one hash over all of them; fewer hashes than a window are one window.
    An empty or null text has none. Hashes are compared by their first 36 bits.
    """
    # A match starts at each character, but never between the two halves of one outside the basic plane.
    grams = F.regexp_extract_all(text, F.lit(rf"(?s)(?![\x{{DC00}}-\x{{DFFF}}])(?=(.{{{gram}}}))"), F.lit(1))
    grams = F.when(F.char_length(text) >= gram, grams).when(text != "", F.array(text)).otherwise(F.array().cast("array<string>"))

    def kept(own: Column) -> Column:
        marks = F.transform(own, lambda g, i: _mark(F.xxhash64(g), i))
        places = F.transform(F.array_distinct(_lowest(marks, window)), _place_of)
        return F.transform(places, lambda place: F.struct(F.xxhash64(F.get(own, place)).alias("hash"), place.alias("place")))

    return _let(grams, kept)


def _last_window(same: Column, gram: int, window: int) -> Column:
    """Where the last window inside the first ``same`` characters starts; 0 where none ends there."""
    return F.greatest(same - (gram + window - 1), F.lit(0))


def lasting_hashes(kept: Column, same: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """How many hashes of the fingerprint ``kept`` stay whatever follows the text's first ``same`` characters.

    These are the ones before the hash of the last window inside those characters; ``edited_fingerprint`` finds the rest.
    """
    def before(start: Column) -> Column:
        inside = F.filter(kept, lambda k: k["place"].between(start, start + window - 1))
        lowest = F.array_min(F.transform(inside, lambda k: _mark(k["hash"], k["place"])))
        stay = _let(_place_of(lowest), lambda place: F.size(F.filter(kept, lambda k: k["place"] < place)))
        return F.when(start > 0, stay).otherwise(0)

    return _let(_last_window(same, gram, window), before)


def edited_fingerprint(edited: Column, same: Column, hashes: Column, lasting: Column,
                       gram: int = GRAM, window: int = WINDOW) -> Column:
    """The hashes of ``fingerprint(edited)``, made from those of a text that begins with the same ``same`` characters.

    ``hashes`` are that text's, and the first ``lasting`` of them stay (``lasting_hashes``). Only the characters from the
    last unchanged window on are hashed.
    """
    end = F.substring(edited, _last_window(same, gram, window) + 1, F.char_length(edited))
    return F.concat(F.slice(hashes, 1, lasting), fingerprint(end, gram, window)["hash"])


def likeness(one: Column, other: Column) -> Column:
    """Shared part of two arrays of hashes, from 0 to 1; 1 for two empty ones."""
    union = F.size(F.array_union(one, other))
    return F.when(union == 0, 1.0).otherwise(F.size(F.array_intersect(one, other)) / union)


def _unedited(text: Column) -> Column:
    """How many code points of ``text`` stand before its last quarter."""
    return F.char_length(text) - F.floor(F.char_length(text) / 4).cast("int")


def edited_text(text: Column, following: Column) -> Column:
    """``text`` with its last quarter of code points replaced by as many from the start of ``following``."""
    return F.concat(F.left(text, _unedited(text)), F.left(following, F.char_length(text) - _unedited(text)))


def compare_with_next(documents: DataFrame) -> DataFrame:
    """Each document's fingerprint beside those of its edited text and of the next document by ``doc_id``.

    Returns ``doc_id, n_chars, edited_text, hashes, edited_hashes, next_hashes`` for every row, each the hashes of a
    fingerprint in order. After the last document comes the first. Null texts count as empty. Where
    rows share a ``doc_id``, the next document of the one before is the one of them with the smallest text, and
    all have the same next document; a null ``doc_id`` comes first. Other columns are ignored.

    Only ids and lengths are sorted. A document then receives the start of the next text and its hashes, so
    each text moves once and about a quarter of it a second time. Of an edited text only the new end is hashed.
    """
    # A key that is never null lets the grouping and the join after it share one shuffle.
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    # Both joins below read the same columns, so each text is hashed and shuffled once for both.
    texts = (documents.select(key.alias("key"), F.coalesce("text", F.lit("")).alias("text"))
             .withColumn("kept", fingerprint(F.col("text")))
             .select("key", "text", F.col("kept.hash").alias("hashes"),
                     lasting_hashes(F.col("kept"), _unedited(F.col("text"))).alias("lasting")))
    ids = with_position(
        documents.groupBy("doc_id").agg(F.floor(F.max(F.coalesce(F.char_length("text"), F.lit(0))) / 4).alias("quarter")),
        [F.col("doc_id").asc_nulls_first()]).withColumn("key", key)
    count = ids.count()
    before = ids.select(F.col("key").alias("previous"), "quarter",
                        (F.col("position") % F.lit(max(count, 1)) + 1).alias("position"))
    starts = (texts.join(ids.select("key", "position").join(before, "position").drop("position"), "key")
              .select("previous", F.struct(
                  F.left("text", F.col("quarter").cast("int")).alias("start"), "hashes", "lasting").alias("next"))
              .groupBy("previous").agg(F.min("next").alias("next")))
    return (texts.join(starts, F.col("key") == F.col("previous"))
            .select(F.nullif("key", F.lit("")).cast(documents.schema["doc_id"].dataType).alias("doc_id"), "text", texts["hashes"], texts["lasting"],
                    edited_text(F.col("text"), F.col("next.start")).alias("edited_text"),
                    F.col("next.hashes").alias("next_hashes"))
            .select("doc_id", F.char_length("text").cast("long").alias("n_chars"), "edited_text",
                    "hashes", edited_fingerprint(F.col("edited_text"), _unedited(F.col("text")), F.col("hashes"), F.col("lasting"))
                    .alias("edited_hashes"), "next_hashes"))
