"""Normalised matching keys for contacts and names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing white space as Unicode defines it (Java's \s is ASCII only).
_OUTER_SPACE = r"^[\p{IsWhite_Space}]+|[\p{IsWhite_Space}]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def folded_key(text: Column | str) -> Column:
    """Text without outer white space, lower-cased; NULL when nothing is left."""
    key = F.lower(F.regexp_replace(_col(text), _OUTER_SPACE, ""))
    return F.nullif(key, F.lit(""))


def phone_key(phone: Column | str) -> Column:
    """Last ten ASCII digits of a phone number, or NULL when it has fewer than ten."""
    digits = F.regexp_replace(_col(phone), r"[^0-9]", "")
    return F.when(F.length(digits) >= 10, F.substring(digits, -10, 10))


def method_key(method: Column | str) -> Column:
    """Payment method as checkout validation compares it: lower-cased, not trimmed."""
    return F.lower(_col(method))


ACCEPTED_METHODS = ("kaspi", "card", "cash")
