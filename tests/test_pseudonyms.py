"""Tokens against Python's hmac, and a copied store that joins and decodes as the original does."""

import hashlib
import hmac
import json
import os
from collections import Counter

from pyspark.sql import functions as F

from kassaflow import jobs
from kassaflow.plans.pseudonyms import PERSONAL, keyed_hash, pseudonymised_signups
from kassaflow.sources.requests import decode_signups
from kassaflow.sources.store import FEEDS, REQUEST_FEED, STORE_TABLES, load
from tests.compare import data_dir
from tests.fixture_store import ts


def test_keyed_hash_is_hmac(spark):
    texts = ["", "a", "Ержан", "x" * 300]
    for secret in ("made-up secret", "k" * 64, "long" * 40):
        got = spark.createDataFrame([(t,) for t in texts], "t string").select(keyed_hash(secret, F.col("t"))).collect()
        assert [r[0] for r in got] == [hmac.new(secret.encode(), t.encode(), hashlib.sha256).hexdigest() for t in texts]


def test_copy_keeps_joins_repeats_and_gaps(spark, scratch):
    folder, out = data_dir("odd"), os.path.join(scratch, "copy")
    jobs.pseudonymised_store(spark, folder, secret="made-up secret", output=out)
    for table in STORE_TABLES + FEEDS:
        before, after = load(spark, folder, table), load(spark, out, table)
        assert before.schema == after.schema
        if table not in ("customers", "signup_requests"):
            assert Counter(before.collect()) == Counter(after.collect())

    old, new = (decode_signups(load(spark, f, "signup_requests")).collect() for f in (folder, out))
    assert {r.request_id: r.reason for r in old} == {r.request_id: r.reason for r in new}
    people, copied = (load(spark, f, "customers").collect() for f in (folder, out))
    assert Counter((r.customer_id, r.created_at) for r in people) == Counter((r.customer_id, r.created_at) for r in copied)
    for field in PERSONAL.values():
        pairs = {(a[field], b[field]) for before, after, key in ((people, copied, "customer_id"), (old, new, "request_id"))
                 for a, b in zip(sorted(before, key=lambda r: r[key]), sorted(after, key=lambda r: r[key]))}
        assert len({a for a, _ in pairs}) == len({b for _, b in pairs}) == len(pairs)  # one token for each value
        assert all((a == b) == (not a) for a, b in pairs)


def test_bodies_keep_their_keys(spark):
    """Made-up sign-up bodies: a missing key, null, an empty text, a number, an extra key and broken JSON."""
    bodies = ['{"firstName": "A", "email": null, "phone": "", "extra": "secret"}', '{"phone": 7701, "phone": 7702}',
              "{}", "[1]", "{broken", None]
    feed = spark.createDataFrame([(i, ts("2024-01-01"), None, b) for i, b in enumerate(bodies)], REQUEST_FEED)
    got = [r.body and json.loads(r.body) for r in pseudonymised_signups(feed, "s").orderBy("request_id").collect()]
    assert [b and list(b) for b in got] == [["firstName", "email", "phone"], ["phone"], {}, None, None, None]
    assert got[0]["email"] is None and got[0]["phone"] == ""
    assert got[1]["phone"] == hmac.new(b"s", b"phone:7702", hashlib.sha256).hexdigest()


def test_secret_decides_the_tokens(spark):
    first, same, other, drawn = (
        {tuple(r) for r in jobs.pseudonymised_store(spark, data_dir("sf0.001"), secret=s).select("email").collect() if r[0]}
        for s in ("one", "one", "two", None))
    assert first == same and not first & other and not first & drawn
