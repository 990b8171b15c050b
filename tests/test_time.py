"""Wall-clock arithmetic gives the same answers whatever the session time zone."""

from datetime import datetime

import pytest

from kassaflow.operators.sessions import label_sessions
from kassaflow.plans.feeds import repeated_purchase_requests
from kassaflow.sources.store import REQUEST_FEED
from kassaflow.streaming.monitors import late_requests


@pytest.fixture()
def dst_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    # A zone whose clocks jump from 02:00 to 03:00 on 2025-03-09.
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield
    spark.conf.set("spark.sql.session.timeZone", old)


def test_differences_ignore_daylight_saving(spark, dst_zone):
    # Made-up requests around the clock change.
    rows = [
        (1, datetime(2025, 3, 9, 3, 30), datetime(2025, 3, 9, 1, 45), '{"a": 1}'),
        (2, datetime(2025, 3, 9, 3, 30, 4), datetime(2025, 3, 9, 3, 30, 4), '{"a": 1}'),
    ]
    feed = spark.createDataFrame(rows, REQUEST_FEED)
    late = {r.request_id: r.delay_seconds for r in late_requests(feed).collect()}
    assert late == {1: 6300}
    repeats = {r.request_id: r.seconds_apart for r in repeated_purchase_requests(feed).collect()}
    assert repeats == {2: 4.0}


def test_session_gaps_use_wall_clock(spark, dst_zone):
    rows = [(1, 7, datetime(2025, 3, 9, 1, 50)), (2, 7, datetime(2025, 3, 9, 3, 10))]
    df = spark.createDataFrame(rows, "id long, k long, ts timestamp_ntz")
    got = {r.id: r.session_start for r in label_sessions(df, "k", "ts", "id", 1800).collect()}
    # 80 wall-clock minutes apart: two sessions, although only 20 real minutes passed.
    assert got == {1: datetime(2025, 3, 9, 1, 50), 2: datetime(2025, 3, 9, 3, 10)}
