"""Arithmetic on timestamps without time zone, independent of the session time zone.

The store's times are wall-clock values (``timestamp_ntz``). Casting them to
``timestamp`` would route differences through the session time zone and shift
them by an hour across daylight-saving changes, so all arithmetic here works on
the wall clock itself.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _epoch() -> Column:
    return F.lit(_EPOCH).cast("timestamp_ntz")


def wall_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to the wall-clock time ``ts``."""
    return F.timestamp_diff("MICROSECOND", _epoch(), _col(ts))


def from_wall_micros(micros: Column | str) -> Column:
    """The wall-clock time (``timestamp_ntz``) ``micros`` microseconds after 1970-01-01 00:00."""
    return F.timestamp_add("MICROSECOND", _col(micros), _epoch())


def micros_between(earlier: Column | str, later: Column | str) -> Column:
    """Microseconds from ``earlier`` to ``later``."""
    return F.timestamp_diff("MICROSECOND", _col(earlier), _col(later))


def days_between(earlier: Column | str, later: Column | str) -> Column:
    """Days (fractional) from ``earlier`` to ``later``."""
    return micros_between(earlier, later) / F.lit(86_400_000_000.0)


def as_event_time(ts: Column | str) -> Column:
    """``ts`` as a ``timestamp`` whose UTC reading equals the wall clock, for watermarks and windows."""
    return F.timestamp_micros(wall_micros(ts))


def event_time_to_wall(ts: Column | str) -> Column:
    """Inverse of ``as_event_time``."""
    return from_wall_micros(F.unix_micros(_col(ts)))
