"""Sessionization of time-stamped rows per key, safe for a key holding a large share of rows.

Windows cover one key's rows of one day, so a busy key is spread over tasks. Two small
tables with a row per key and day carry over what a day needs from earlier ones: the
last time seen, and the start of the session that was open. Every row is labelled with
the start time of its session, so sessions that span days are merged by a plain grouped
aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kassaflow.functions.time import from_wall_micros, wall_micros
from kassaflow.operators.sequence import materialize

DAY_MICROS = 86_400_000_000


def label_sessions(df: DataFrame, key: str, ts: str, tie: str, gap_seconds: int,
                   name: str = "session_start") -> DataFrame:
    """Add ``name``: the ``ts`` of the first row of each row's session within ``key``.

    A new session starts at a key's first row and whenever the gap to the previous
    row (ordered by ``ts`` then ``tie``) exceeds ``gap_seconds``; a gap of exactly
    ``gap_seconds`` continues the session. ``ts`` and ``key`` must not be NULL.
    """
    by_day = [key, "__day"]
    in_day = Window.partitionBy(*by_day).orderBy("__us", tie)
    days = Window.partitionBy(key).orderBy("__day")
    rows = df.withColumn("__us", wall_micros(ts)).withColumn("__day", F.floor(F.col("__us") / DAY_MICROS))

    last_seen = rows.groupBy(*by_day).agg(F.max("__us").alias("__last")).select(
        *by_day, F.lag("__last").over(days).alias("__day_before"))
    previous = F.coalesce("__previous", "__day_before")
    starts = previous.isNull() | (F.col("__us") - previous > gap_seconds * 1_000_000)
    flagged = materialize(
        rows.withColumn("__previous", F.lag("__us").over(in_day)).join(last_seen, by_day)
        .select(*df.columns, "__us", "__day", F.when(starts, F.col("__us")).alias("__start")), "session_starts")

    still_open = flagged.groupBy(*by_day).agg(F.max("__start").alias("__latest")).select(
        *by_day, F.max("__latest").over(days.rowsBetween(Window.unboundedPreceding, -1)).alias("__open"))
    latest = F.max("__start").over(in_day.rowsBetween(Window.unboundedPreceding, 0))
    return flagged.withColumn("__latest", latest).join(still_open, by_day).select(
        *df.columns, from_wall_micros(F.coalesce("__latest", "__open")).alias(name))
