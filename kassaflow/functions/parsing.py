"""Strict binding of request text to numbers, and typed access to JSON request bodies.

Bodies are parsed once into Spark's VARIANT type, which keeps the JSON type of every
value (string, integer, decimal, double, boolean, null), so a number sent as text
can be told from one sent as a JSON number without leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Optional minus and ASCII digits; optionally a point and more ASCII digits.
INTEGER_TEXT = r"^-?[0-9]+\z"
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"
INTEGER_JSON_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c

END_MARK = "~end"
DUPLICATE_KEYS = "spark.sql.variant.allowDuplicateKeys"


def integer_from_text(text: Column | str, sql_type: str = "bigint") -> Column:
    """Integer value of text of an optional '-' and ASCII digits within ``sql_type``'s range, else NULL."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast(sql_type))


def decimal_from_text(text: Column | str, sql_type: str = "decimal(18,2)") -> Column:
    """Decimal value (rounded half away from zero) of plain decimal text, else NULL."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(sql_type))


def with_json_fields(df: DataFrame, body: str, keys: list[str], prefix: str = "__j") -> DataFrame:
    """Parse ``body`` and add, per key, its value as VARIANT, its JSON type and its text.

    The body must be one JSON object and nothing else. It is parsed inside an array that ends with a
    mark: text after the object, or a second object, moves or hides the mark. Of a repeated key the last
    value counts.

    Added columns: ``<prefix>_object`` (true for a JSON object body) and for each key
    ``<prefix>_<key>_v`` (VARIANT or NULL), ``<prefix>_<key>_t`` (JSON type name,
    'VOID' for JSON null, NULL if absent), ``<prefix>_<key>_s`` (the string when
    the value is a JSON string) and ``<prefix>_<key>_j`` (any other value as its JSON text). Each piece is
    computed in its own projection, so the body is parsed once; only texts of values that aren't strings
    take another look at it.
    """
    conf = df.sparkSession.conf
    before = conf.get(DUPLICATE_KEYS)
    conf.set(DUPLICATE_KEYS, "true")  # read when the expression is resolved, so it is needed only here
    try:
        parsed = df.withColumn(f"{prefix}_var", F.try_parse_json(F.concat(F.lit("["), F.col(body), F.lit(f',"{END_MARK}"]'))))
    finally:
        conf.set(DUPLICATE_KEYS, before)
    var, fields = F.col(f"{prefix}_var"), F.col(f"{prefix}_fields")
    names = ", ".join(f"`{k}`: variant" for k in keys)
    parsed = parsed.withColumn(f"{prefix}_fields", F.when(
        F.try_variant_get(var, "$[1]", "string") == END_MARK, F.try_variant_get(var, "$[0]", f"struct<{names}>")))
    parsed = parsed.select("*", fields.isNotNull().alias(f"{prefix}_object"), *[fields[k].alias(f"{prefix}_{k}_v") for k in keys])
    parsed = parsed.select("*", *[F.schema_of_variant(f"{prefix}_{k}_v").alias(f"{prefix}_{k}_t") for k in keys])
    texts = []
    for k in keys:
        kind = F.col(f"{prefix}_{k}_t")
        texts.append(F.when(kind == "STRING", F.try_variant_get(F.col(f"{prefix}_{k}_v"), "$", "string")).alias(f"{prefix}_{k}_s"))
        texts.append(F.when(~kind.isin("STRING", "VOID"), F.from_json(F.col(body), f"`{k}` string")[k]).alias(f"{prefix}_{k}_j"))
    return parsed.select("*", *texts).drop(f"{prefix}_var", f"{prefix}_fields")


class JsonFields:
    """Typed values of the keys added by ``with_json_fields``.

    Numbers are NULL for a missing key, JSON null, empty string or unparsable value;
    ``unparsable`` tells the last case from the others by the finished value, so that no number is parsed twice.
    """

    def __init__(self, prefix: str = "__j"):
        self.prefix = prefix
        self.is_object = F.col(f"{prefix}_object")

    def _parts(self, key: str) -> tuple[Column, Column, Column]:
        p = self.prefix
        return F.col(f"{p}_{key}_v"), F.col(f"{p}_{key}_t"), F.col(f"{p}_{key}_s")

    def text(self, key: str) -> Column:
        """A JSON string exactly as sent; other JSON values as their JSON text; NULL if absent or null."""
        _, kind, string = self._parts(key)
        return (F.when(kind == "STRING", string)
                 .when(kind.isNull() | (kind == "VOID"), F.lit(None).cast("string"))
                 .otherwise(F.col(f"{self.prefix}_{key}_j")))

    def _blank(self, key: str) -> Column:
        _, kind, string = self._parts(key)
        return kind.isNull() | (kind == "VOID") | ((kind == "STRING") & (string == ""))

    def unparsable(self, key: str, value: Column | str) -> Column:
        """Whether ``value``, the number made from ``key``, is NULL though something was sent."""
        return _col(value).isNull() & ~self._blank(key)

    def integer(self, key: str, sql_type: str = "bigint") -> Column:
        """A JSON integer, or a string of an optional '-' and ASCII digits, within ``sql_type``."""
        value, kind, string = self._parts(key)
        return (F.when(kind == "STRING", integer_from_text(string, sql_type))
                 .when(kind.isin(*INTEGER_JSON_TYPES), F.try_variant_get(value, "$", sql_type)))

    def decimal(self, key: str, sql_type: str = "decimal(18,2)") -> Column:
        """A JSON number or plain decimal text, rounded half away from zero to ``sql_type``'s scale."""
        value, kind, string = self._parts(key)
        numeric = kind.isin(*INTEGER_JSON_TYPES) | kind.startswith("DECIMAL") | (kind == "DOUBLE")
        return (F.when(kind == "STRING", decimal_from_text(string, sql_type))
                 .when(numeric, F.try_variant_get(value, "$", sql_type)))
