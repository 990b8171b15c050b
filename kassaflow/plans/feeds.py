"""Behaviour seen in the purchase request feed: shopping sessions and double submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kassaflow.functions.time import wall_micros
from kassaflow.operators.sequence import materialize
from kassaflow.operators.sessions import label_sessions
from kassaflow.sources.requests import PARSE_PURCHASE_REQUESTS_SQL, decode_purchases, distinct_requests

SESSION_GAP_SECONDS = 30 * 60
REPEAT_WINDOW_SECONDS = 5
HOUR_MICROS = 3_600_000_000


def purchase_sessions(purchase_feed: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Each customer's purchase requests split into sessions at gaps longer than ``gap_seconds``.

    Returns ``customer_id, session_start, session_end, requests, products``. Requests
    are labelled with their session's start by ``label_sessions``; sessions are then a
    grouped aggregate.
    """
    # Decode once and keep the typed rows: a filter on decoded fields would otherwise be
    # pushed below the decoding and re-parse every body inside the filter.
    decoded = materialize(decode_purchases(purchase_feed).select(
        "request_id", "customer_id", "product_id", "requested_at"), "purchases")
    decoded = decoded.where(F.col("customer_id").isNotNull() & F.col("requested_at").isNotNull())
    labelled = label_sessions(decoded, "customer_id", "requested_at", "request_id", gap_seconds)
    return labelled.groupBy("customer_id", "session_start").agg(
        F.max("requested_at").alias("session_end"),
        F.count(F.lit(1)).alias("requests"),
        F.countDistinct("product_id").alias("products"))


def repeated_purchase_requests(purchase_feed: DataFrame, seconds: int = REPEAT_WINDOW_SECONDS) -> DataFrame:
    """Requests repeating an earlier request's exact body within ``seconds``.

    Returns ``request_id, earlier_request_id, seconds_apart``: the smallest id among
    requests with the same non-NULL body received at most ``seconds`` earlier (equal
    arrival times ordered by id). A sliding window over each body's arrivals finds
    candidates without pairing requests.

    Windows cover one body's arrivals of one hour, so a body sent very often is spread
    over tasks. Requests from the last ``seconds`` of an hour are copied to the next
    one, where they only serve as candidates.
    """
    reach = seconds * 1_000_000
    arrived = F.col("__us")
    hour = F.floor(arrived / HOUR_MICROS)
    rows = (distinct_requests(purchase_feed).where(F.col("body").isNotNull())
            .select("request_id", "body", wall_micros("received_at").alias("__us"))
            .select("*", F.explode(F.sequence(hour, F.floor((arrived + reach) / HOUR_MICROS))).alias("__hour")))
    by_time = Window.partitionBy("body", "__hour").orderBy("__us")
    earlier = F.min(F.struct("request_id", "__us")).over(by_time.rangeBetween(-reach, -1))
    same_time = F.min("request_id").over(Window.partitionBy("body", "__hour", "__us"))
    found = rows.select("request_id", "__us", "__hour", earlier.alias("__e"),
                        F.when(same_time < F.col("request_id"), same_time).alias("__s")).where(F.col("__hour") == hour)
    chosen_id = F.least(F.col("__e.request_id"), F.col("__s"))
    apart = (F.when(chosen_id == F.col("__s"), F.lit(0.0))
              .otherwise((F.col("__us") - F.col("__e.__us")) / F.lit(1_000_000.0)))
    return found.where(chosen_id.isNotNull()).select(
        "request_id", chosen_id.alias("earlier_request_id"), apart.alias("seconds_apart"))


# Reference SQL (DuckDB) for the tests: the same results stated directly.
def _sessions_sql(parsed: str) -> str:
    return f"""
WITH p AS (SELECT * FROM ({parsed}) WHERE customer_id IS NOT NULL AND requested_at IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(requested_at) OVER w IS NULL
                       OR requested_at - lag(requested_at) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS starts
      FROM p WINDOW w AS (PARTITION BY customer_id ORDER BY requested_at, request_id)),
s AS (SELECT *, sum(starts) OVER (PARTITION BY customer_id ORDER BY requested_at, request_id
                                  ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT customer_id, min(requested_at) AS session_start, max(requested_at) AS session_end,
       count(*)::BIGINT AS requests, count(DISTINCT product_id)::BIGINT AS products
FROM s GROUP BY customer_id, sid
"""


PURCHASE_SESSIONS_SQL = _sessions_sql(PARSE_PURCHASE_REQUESTS_SQL)

REPEATED_PURCHASE_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) request_id, received_at, body FROM purchase_requests WHERE body IS NOT NULL)
SELECT a.request_id, min(b.request_id) AS earlier_request_id,
       arg_min((epoch_us(a.received_at) - epoch_us(b.received_at)) / 1000000.0, b.request_id) AS seconds_apart
FROM r a JOIN r b ON a.body = b.body AND a.request_id <> b.request_id
 AND (b.received_at < a.received_at OR (b.received_at = a.received_at AND b.request_id < a.request_id))
 AND b.received_at >= a.received_at - INTERVAL 5 SECOND
GROUP BY a.request_id
"""
