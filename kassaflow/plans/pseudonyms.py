"""A copy of the store without names and contacts, in which every join, repeat and gap stays.

Each name or contact is replaced by a keyed hash (HMAC-SHA-256). Plain hashes could be undone by hashing a list of
common names; without the secret this can't. All of it runs as Spark expressions.

The secret is part of the query plan. Set ``spark.sql.redaction.string.regex`` or keep this job's event logs private.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassaflow.functions.parsing import JsonFields, with_json_fields

# Sign-up body keys and the customer columns that they fill.
PERSONAL = {"firstName": "first_name", "lastName": "last_name", "email": "email", "phone": "phone"}
_BLOCK = 64  # bytes that SHA-256 takes at a time


def keyed_hash(secret: str, message: Column) -> Column:
    """HMAC-SHA-256 of a string or binary column in hexadecimal; NULL for NULL."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK else key).ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message.cast("binary")), 256))), 256)


def token(secret: str, field: str, value: Column) -> Column:
    """The token that stands for ``value`` in ``field``; NULL and empty values stay."""
    return F.when(F.length(value) > 0, keyed_hash(secret, F.concat(F.lit(f"{field}:"), value))).otherwise(value)


def pseudonymised_customers(customers: DataFrame, secret: str) -> DataFrame:
    """``customers`` with a token for each name, email and phone; other columns, extra ones too, are unchanged."""
    return customers.withColumns({c: token(secret, c, F.col(c)) for c in PERSONAL.values()})


def pseudonymised_signups(signup_feed: DataFrame, secret: str) -> DataFrame:
    """``signup_feed`` whose bodies keep only the four personal keys, with the tokens of ``pseudonymised_customers``.

    A key that a body lacks stays absent, JSON null stays null, and numbers and the like get the token of their text.
    Bodies that aren't JSON objects become NULL. So each request decodes as before but for the tokens.
    """
    body = JsonFields()
    parsed = with_json_fields(signup_feed, "body", list(PERSONAL))
    entries = F.filter(F.array(*[
        F.struct(F.lit(key).alias("key"), token(secret, field, body.text(key)).alias("value"),
                 F.col(f"{body.prefix}_{key}_t").isNotNull().alias("sent")) for key, field in PERSONAL.items()]),
        lambda entry: entry["sent"])
    pairs = F.map_from_entries(F.transform(entries, lambda e: F.struct(e["key"], e["value"])))
    replaced = F.when(body.is_object, F.to_json(pairs, {"ignoreNullFields": "false"}))
    return parsed.withColumn("body", replaced).select(*signup_feed.columns)
