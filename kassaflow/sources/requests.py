"""Decoding of the request feeds into typed rows with an accept/reject reason.

Each feed row is one HTTP request body as the server received it. A request can
be delivered twice with identical copies, so every decoder keeps one row per
``request_id``. A rejected request stays in the output with its ``reason``; callers
split on ``reason IS NULL``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassaflow.functions.parsing import JsonFields, integer_from_text, with_json_fields


def distinct_requests(feed: DataFrame) -> DataFrame:
    """One row per ``request_id`` (redelivered copies are identical)."""
    return feed.dropDuplicates(["request_id"])


def _first_reason(*checks: tuple) -> F.Column:
    expr = None
    for condition, reason in checks:
        expr = F.when(condition, F.lit(reason)) if expr is None else expr.when(condition, F.lit(reason))
    return expr


def decode_signups(feed: DataFrame) -> DataFrame:
    """Sign-up bodies ``{firstName, lastName, email, phone}`` to typed customer fields.

    Strings are kept exactly; numbers and booleans become their JSON text.
    ``reason``: 'bad_json' for a NULL or non-object body, 'missing_name' for a NULL
    or empty first name (names of only spaces pass), else NULL.
    """
    body = JsonFields()
    fields = {
        "first_name": body.text("firstName"),
        "last_name": body.text("lastName"),
        "email": body.text("email"),
        "phone": body.text("phone"),
    }
    ok = body.is_object
    parsed = with_json_fields(distinct_requests(feed), "body", ["firstName", "lastName", "email", "phone"])
    typed = parsed.select(
        "request_id", "received_at",
        *[F.when(ok, value).alias(name) for name, value in fields.items()],
        ok.alias("__ok"))
    reason = _first_reason(
        (~F.col("__ok"), "bad_json"),
        (F.coalesce(F.length("first_name"), F.lit(0)) == 0, "missing_name"))
    return typed.withColumn("reason", reason).drop("__ok")


def decode_products(feed: DataFrame) -> DataFrame:
    """New-product bodies ``{name, price, stock}``; price and stock may arrive as typed text.

    ``reason``: 'bad_json', 'missing_name', 'bad_number' (unparsable price or stock),
    else NULL. Unparsable numbers are NULL; missing, null or empty ones are NULL
    without a rejection.
    """
    body = JsonFields()
    typed = with_json_fields(distinct_requests(feed), "body", ["name", "price", "stock"]).withColumns({
        "name": body.text("name"), "price": body.decimal("price"), "stock": body.integer("stock", "int")})
    reason = _first_reason(
        (~body.is_object, "bad_json"),
        (F.coalesce(F.length("name"), F.lit(0)) == 0, "missing_name"),
        (body.unparsable("price", "price") | body.unparsable("stock", "stock"), "bad_number"))
    return typed.select("request_id", "received_at", "name", "price", "stock", reason.alias("reason"))


def decode_purchases(feed: DataFrame) -> DataFrame:
    """One row per request id, decoded as in ``decode_purchases_rows``."""
    return decode_purchases_rows(distinct_requests(feed))


def decode_purchases_rows(feed: DataFrame) -> DataFrame:
    """Checkout bodies ``{customerId, productId, price, method}`` to typed fields.

    Ids are JSON integers or digit strings within 64 bits; price is a JSON number
    or plain decimal text rounded to cents; method is kept exactly as sent.
    ``reason``: 'bad_json', 'bad_number', else NULL (business checks come later).
    """
    body = JsonFields()
    typed = with_json_fields(feed, "body", ["customerId", "productId", "price", "method"]).withColumns({
        "customer_id": body.integer("customerId"), "product_id": body.integer("productId"),
        "price": body.decimal("price"), "method": body.text("method")})
    bad = (body.unparsable("customerId", "customer_id") | body.unparsable("productId", "product_id")
           | body.unparsable("price", "price"))
    reason = _first_reason((~body.is_object, "bad_json"), (bad, "bad_number"))
    return typed.select("request_id", "received_at", "requested_at", "customer_id", "product_id", "price", "method",
                        reason.alias("reason"))


def parse_requests(feed: DataFrame, kind: str) -> tuple[DataFrame, DataFrame]:
    """Decode a feed of ``kind`` ('signup', 'product', 'purchase' or 'delete').

    Returns ``(accepted, rejected)``: rows with a NULL ``reason`` and the others.
    """
    decoders = {"signup": decode_signups, "product": decode_products,
                "purchase": decode_purchases, "delete": decode_deletes}
    decoded = decoders[kind](feed)
    return decoded.where(F.col("reason").isNull()), decoded.where(F.col("reason").isNotNull())


def decode_deletes(feed: DataFrame) -> DataFrame:
    """Delete path text to a 32-bit product id; anything else is 'bad_id'."""
    product_id = integer_from_text("product_ref", "int").cast("bigint")
    return distinct_requests(feed).select(
        "request_id", "received_at",
        product_id.alias("product_id"),
        F.when(product_id.isNull(), F.lit("bad_id")).alias("reason"))


# Reference SQL (DuckDB) for the tests: the same decoding stated with DuckDB's JSON functions.
def _text_sql(key: str) -> str:
    return (f"CASE json_type(body, '$.{key}') WHEN 'VARCHAR' THEN json_extract_string(body, '$.{key}') "
            f"WHEN 'NULL' THEN NULL ELSE json_extract(body, '$.{key}')::VARCHAR END")


def _blank_sql(key: str) -> str:
    return (f"(json_type(body, '$.{key}') IS NULL OR json_type(body, '$.{key}') = 'NULL' OR "
            f"(json_type(body, '$.{key}') = 'VARCHAR' AND json_extract_string(body, '$.{key}') = ''))")


def _int_sql(key: str, sql_type: str) -> str:
    return (f"CASE WHEN json_type(body, '$.{key}') = 'VARCHAR' THEN "
            f"CASE WHEN regexp_full_match(json_extract_string(body, '$.{key}'), '-?[0-9]+') "
            f"THEN TRY_CAST(json_extract_string(body, '$.{key}') AS {sql_type}) END "
            f"WHEN json_type(body, '$.{key}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract(body, '$.{key}')::VARCHAR AS {sql_type}) END")


def _dec_sql(key: str) -> str:
    return (f"CASE WHEN json_type(body, '$.{key}') = 'VARCHAR' THEN "
            f"CASE WHEN regexp_full_match(json_extract_string(body, '$.{key}'), '-?[0-9]+(\\.[0-9]+)?') "
            f"THEN TRY_CAST(json_extract_string(body, '$.{key}') AS DECIMAL(18,2)) END "
            f"WHEN json_type(body, '$.{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN TRY_CAST(json_extract(body, '$.{key}')::VARCHAR AS DECIMAL(18,2)) END")


def _objects_sql(feed: str) -> str:
    return (f"(SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS ok "
            f"FROM (SELECT DISTINCT ON (request_id) * FROM {feed}))")


PARSE_SIGNUP_REQUESTS_SQL = f"""
SELECT request_id, received_at, first_name, last_name, email, phone,
       CASE WHEN NOT ok THEN 'bad_json' WHEN coalesce(length(first_name), 0) = 0 THEN 'missing_name' END AS reason
FROM (SELECT request_id, received_at, ok,
             CASE WHEN ok THEN {_text_sql('firstName')} END AS first_name,
             CASE WHEN ok THEN {_text_sql('lastName')} END AS last_name,
             CASE WHEN ok THEN {_text_sql('email')} END AS email,
             CASE WHEN ok THEN {_text_sql('phone')} END AS phone
      FROM {_objects_sql('signup_requests')})
"""

PARSE_PRODUCT_REQUESTS_SQL = f"""
SELECT request_id, received_at, name, price, stock,
       CASE WHEN NOT ok THEN 'bad_json' WHEN coalesce(length(name), 0) = 0 THEN 'missing_name'
            WHEN bad THEN 'bad_number' END AS reason
FROM (SELECT request_id, received_at, ok,
             CASE WHEN ok THEN {_text_sql('name')} END AS name,
             CASE WHEN ok THEN {_dec_sql('price')} END AS price,
             CASE WHEN ok THEN {_int_sql('stock', 'INTEGER')} END AS stock,
             CASE WHEN ok THEN ({_dec_sql('price')}) IS NULL AND NOT {_blank_sql('price')}
                     OR ({_int_sql('stock', 'INTEGER')}) IS NULL AND NOT {_blank_sql('stock')} ELSE false END AS bad
      FROM {_objects_sql('product_requests')})
"""

PARSE_PURCHASE_REQUESTS_SQL = f"""
SELECT request_id, received_at, requested_at, customer_id, product_id, price, method,
       CASE WHEN NOT ok THEN 'bad_json' WHEN bad THEN 'bad_number' END AS reason
FROM (SELECT request_id, received_at, requested_at, ok,
             CASE WHEN ok THEN {_int_sql('customerId', 'BIGINT')} END AS customer_id,
             CASE WHEN ok THEN {_int_sql('productId', 'BIGINT')} END AS product_id,
             CASE WHEN ok THEN {_dec_sql('price')} END AS price,
             CASE WHEN ok THEN {_text_sql('method')} END AS method,
             CASE WHEN ok THEN ({_int_sql('customerId', 'BIGINT')}) IS NULL AND NOT {_blank_sql('customerId')}
                     OR ({_int_sql('productId', 'BIGINT')}) IS NULL AND NOT {_blank_sql('productId')}
                     OR ({_dec_sql('price')}) IS NULL AND NOT {_blank_sql('price')} ELSE false END AS bad
      FROM {_objects_sql('purchase_requests')})
"""

PARSE_DELETE_REQUESTS_SQL = """
SELECT request_id, received_at, product_id, CASE WHEN product_id IS NULL THEN 'bad_id' END AS reason
FROM (SELECT request_id, received_at,
             CASE WHEN regexp_full_match(product_ref, '-?[0-9]+') THEN TRY_CAST(product_ref AS INTEGER) END::BIGINT
               AS product_id
      FROM (SELECT DISTINCT ON (request_id) * FROM delete_requests))
"""
