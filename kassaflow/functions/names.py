"""Name normalisation for matching: Cyrillic to Latin transliteration and typo-tolerant keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Russian and Kazakh Cyrillic letters written with several Latin letters.
MULTI_LETTER = {
    "щ": "shch", "ж": "zh", "х": "kh", "ц": "ts", "ч": "ch", "ш": "sh", "ю": "iu", "я": "ia",
}
# Russian and Kazakh Cyrillic letters with a one-letter Latin spelling, in alphabet order
# (hard and soft signs are dropped).
ONE_LETTER = {
    "а": "a", "ә": "a", "б": "b", "в": "v", "г": "g", "ғ": "g", "д": "d", "е": "e", "ё": "e",
    "з": "z", "и": "i", "й": "i", "і": "i", "к": "k", "қ": "k", "л": "l", "м": "m", "н": "n",
    "ң": "n", "о": "o", "ө": "o", "п": "p", "р": "r", "с": "s", "т": "t", "у": "u", "ұ": "u",
    "ү": "u", "ф": "f", "һ": "h", "ы": "y", "э": "e", "ъ": "", "ь": "",
}
# Latin spellings that transliterations of one name commonly vary between.
LATIN_VARIANTS = [("kh", "h"), ("q", "k"), ("w", "v"), ("y", "i"), ("j", "zh")]


# Spellings on travel documents and cards that differ from the tables above.
USUAL_LATIN = {"ю": "yu", "я": "ya", "й": "y", "ё": "yo"}
# Latin letters written in Cyrillic, longest first.
CYRILLIC = {
    "shch": "щ", "zh": "ж", "kh": "х", "ts": "ц", "ch": "ч", "sh": "ш", "yu": "ю", "iu": "ю", "ya": "я", "ia": "я",
    "yo": "ё", "a": "а", "b": "б", "c": "к", "d": "д", "e": "е", "f": "ф", "g": "г", "h": "х", "i": "и", "j": "ж",
    "k": "к", "l": "л", "m": "м", "n": "н", "o": "о", "p": "п", "q": "қ", "r": "р", "s": "с", "t": "т", "u": "у",
    "v": "в", "w": "в", "x": "кс", "y": "ы", "z": "з",
}


def in_other_script(text: Column) -> Column:
    """``text`` with its Cyrillic letters written in Latin, or, where it has none, its Latin letters in Cyrillic."""
    def written(letters: dict[str, str]) -> Column:
        out = text
        for one, other in letters.items():
            for before, after in dict.fromkeys([(one, other), (one.capitalize(), other.capitalize()),
                                                (one.upper(), other.upper())]):
                out = F.replace(out, F.lit(before), F.lit(after))
        return out

    return F.when(text.rlike(r"\p{IsCyrillic}"), written(MULTI_LETTER | ONE_LETTER | USUAL_LATIN)).otherwise(written(CYRILLIC))


def latin_letters(text: Column | str, keep_digits: bool = False) -> Column:
    """Lower-case Latin letters of ``text``: Cyrillic transliterated, accents and other characters dropped.

    With ``keep_digits`` ASCII digits are kept as well.
    """
    c = F.lower(F.col(text) if isinstance(text, str) else text)
    c = F.regexp_replace(c, r"\p{M}", "")
    for cyr, lat in MULTI_LETTER.items():
        c = F.replace(c, F.lit(cyr), F.lit(lat))
    singles = {k: v for k, v in ONE_LETTER.items() if v}
    silent = [k for k, v in ONE_LETTER.items() if not v]  # letters without a counterpart are dropped
    c = F.translate(c, "".join([*singles, *silent]), "".join(singles.values()))
    for variant, canonical in LATIN_VARIANTS:
        c = F.replace(c, F.lit(variant), F.lit(canonical))
    c = F.regexp_replace(c, "[^a-z0-9 ]" if keep_digits else "[^a-z ]", "")
    return F.regexp_replace(c, r"([a-z])\1+", "$1")


def name_key(*parts: Column | str) -> Column:
    """Order-free key of a person's name parts: their Latin words sorted and concatenated.

    NULL when no letters remain.
    """
    words = F.split(F.concat_ws(" ", *[latin_letters(p) for p in parts]), " +")
    key = F.array_join(F.array_sort(F.filter(words, lambda w: w != "")), "")
    return F.nullif(key, F.lit(""))


def typo_keys(key: Column) -> Column:
    """Strings that two keys share exactly when one typo parts them: an array of structs (text, needs_whole).

    A substitution leaves the same key with that letter blanked, a swap of neighbours the same key with the
    two in order. A missing letter makes the shorter key equal to the longer one without that letter; such
    texts (``needs_whole``) only count where some record has the text as its whole key, else two keys that
    each lost a different letter would meet.
    """
    n = F.length(key)
    places = F.sequence(F.lit(1), n)

    def around(i: Column, middle: Column, length: int) -> Column:
        return F.concat(F.substr(key, F.lit(1), i - 1), middle, F.substr(key, i + length))

    def entry(text: Column, needs_whole: bool) -> Column:
        return F.struct(text.alias("text"), F.lit(needs_whole).alias("needs_whole"))

    blanked = F.transform(places, lambda i: entry(around(i, F.lit("?"), 1), False))
    dropped = F.transform(places, lambda i: entry(around(i, F.lit(""), 1), True))
    swapped = F.transform(F.filter(places, lambda i: i < n), lambda i: entry(around(i, F.concat(
        F.lit("("), F.array_join(F.array_sort(F.array(F.substr(key, i, F.lit(1)), F.substr(key, i + 1, F.lit(1)))), ""),
        F.lit(")")), 2), False))
    return F.array_distinct(F.concat(F.array(entry(key, False)), blanked, dropped, swapped))


def one_typo_apart(key: Column, other: Column) -> Column:
    """Whether two keys are equal or one typo apart: the keys for which ``typo_keys`` meet. False for NULL."""
    def swapped(k: Column) -> Column:
        return F.transform(F.filter(typo_keys(k), lambda v: ~v["needs_whole"]), lambda v: v["text"])

    typos = F.levenshtein(key, other, 2)
    return F.coalesce(F.when(typos == 2, F.arrays_overlap(swapped(key), swapped(other))).otherwise(typos.isin(0, 1)),
                      F.lit(False))
