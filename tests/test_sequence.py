"""Row numbering against a brute-force ranking, including a hot group and NULL keys."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from kassaflow.operators.sequence import assign_ids, with_group_sequence, with_position


def make_rows(spark, n=5000, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        group = 0 if rnd.random() < 0.4 else rnd.randint(1, 50)
        value = None if rnd.random() < 0.05 else rnd.randint(0, 20)
        rows.append((i, group, value, rnd.randint(-5, 5)))
    return spark.createDataFrame(rows, "id long, g long, v int, amount int").repartition(7)


def test_global_position_matches_sort(spark):
    df = make_rows(spark)
    got = {r.id: r.position for r in with_position(df, [F.col("v").desc_nulls_last(), F.col("id")]).collect()}
    rows = sorted(df.collect(), key=lambda r: (r.v is None, -(r.v or 0), r.id))
    assert got == {r.id: i for i, r in enumerate(rows, 1)}


def test_group_sequence_with_hot_group(spark):
    df = make_rows(spark)
    got = with_group_sequence(df, ["g"], F.coalesce(F.floor(F.col("v") / 4), F.lit(-1)),
                              [F.col("v").asc_nulls_first(), F.col("id")], "seq", {"run": F.col("amount")})
    w = Window.partitionBy("g").orderBy(F.col("v").asc_nulls_first(), "id")
    want = df.select("id", F.row_number().over(w).alias("seq"),
                     F.sum("amount").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"))
    assert sorted(tuple(r) for r in got.select("id", "seq", "run").collect()) == sorted(tuple(r) for r in want.collect())


def test_ids_continue_after_base(spark):
    df = spark.createDataFrame([(5,), (1,), (9,)], "request_id long")
    got = {r.request_id: r.new_id for r in assign_ids(df, [F.col("request_id")], 100, "new_id").collect()}
    assert got == {1: 101, 5: 102, 9: 103}


def test_empty_input(spark):
    df = spark.createDataFrame([], "id long")
    assert with_position(df, [F.col("id")]).count() == 0


def test_sessions_match_gap_rule_with_hot_key(spark):
    from datetime import datetime, timedelta

    from kassaflow.operators.sessions import label_sessions

    rnd = random.Random(11)
    base = datetime(2025, 1, 1)
    rows, t = [], {}
    for i in range(4000):
        key = 0 if rnd.random() < 0.5 else rnd.randint(1, 30)
        step = rnd.choice([0, 60, 1799, 1800, 1801, 4000])
        t[key] = t.get(key, base) + timedelta(seconds=step)
        rows.append((i, key, t[key]))
    df = spark.createDataFrame(rows, "id long, k long, ts timestamp_ntz").repartition(5)
    got = {r.id: r.session_start for r in label_sessions(df, "k", "ts", "id", 1800).collect()}
    want = {}
    for key in {k for _, k, _ in rows}:
        start, prev = None, None
        for i, _, ts in sorted((r for r in rows if r[1] == key), key=lambda r: (r[2], r[0])):
            if prev is None or (ts - prev).total_seconds() > 1800:
                start = ts
            want[i] = start
            prev = ts
    assert got == want


def test_repeats_with_hot_body_across_partitions(spark):
    from datetime import datetime, timedelta

    from kassaflow.plans.feeds import repeated_purchase_requests
    from kassaflow.sources.store import REQUEST_FEED

    rnd = random.Random(5)
    base = datetime(2025, 11, 1)
    rows, t = [], base
    for i in range(3000):
        t += timedelta(milliseconds=rnd.choice([0, 400, 1500, 4999, 5000, 5001, 9000]))
        # Made-up purchase bodies; most requests share one body.
        body = '{"customerId": 1}' if rnd.random() < 0.6 else f'{{"customerId": {rnd.randint(2, 40)}}}'
        rows.append((i, t, t, body))
    feed = spark.createDataFrame(rows, REQUEST_FEED).repartition(6)
    got = {r.request_id: (r.earlier_request_id, round(r.seconds_apart, 6))
           for r in repeated_purchase_requests(feed).collect()}
    want = {}
    for rid, recv, _, body in rows:
        cands = [(o, (recv - orecv).total_seconds()) for o, orecv, _, ob in rows
                 if ob == body and o != rid and (orecv < recv or (orecv == recv and o < rid))
                 and (recv - orecv).total_seconds() <= 5]
        if cands:
            best = min(cands)
            want[rid] = (best[0], round(best[1], 6))
    assert got == want
