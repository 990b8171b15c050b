"""Request bodies to typed fields. Bodies here are made up for the tests."""

from datetime import datetime
from decimal import Decimal as D

from kassaflow.sources import requests as rq
from kassaflow.sources.store import DELETE_FEED, REQUEST_FEED

T0 = datetime(2025, 10, 1)


def feed(spark, bodies):
    return spark.createDataFrame([(i, T0, T0, b) for i, b in enumerate(bodies, 1)], REQUEST_FEED)


def by_id(df):
    return {r.request_id: r for r in df.collect()}


def test_signup_bodies(spark):
    rows = by_id(rq.decode_signups(feed(spark, [
        '{"firstName": "  Dee", "lastName": null, "email": "D@x.test", "phone": 7071234567}',
        '{"firstName": "", "lastName": "Q"}',
        '[1, 2]',
        None,
        'not json',
        '{"firstName": "\\u0415\\u0432\\u0430", "extra": {"a": 1}}',
        '{"firstName": true}',
    ])))
    assert (rows[1].first_name, rows[1].last_name, rows[1].phone, rows[1].reason) == ("  Dee", None, "7071234567", None)
    assert rows[2].reason == "missing_name"
    assert rows[3].reason == rows[4].reason == rows[5].reason == "bad_json"
    assert rows[3].first_name is None
    assert rows[6].first_name == "Ева" and rows[6].email is None and rows[6].reason is None
    assert rows[7].first_name == "true"


def test_product_numbers(spark):
    rows = by_id(rq.decode_products(feed(spark, [
        '{"name": "A", "price": "19.50", "stock": "4"}',
        '{"name": "B", "price": "1 200", "stock": "4"}',
        '{"name": "C", "price": "670.125", "stock": "-3"}',
        '{"name": "D", "price": 7.555, "stock": 3.5}',
        '{"name": "E", "price": "", "stock": null}',
        '{"name": "F", "price": "12,50", "stock": "99999999999"}',
        '{"name": "", "price": "n/a"}',
        '{"name": "G", "price": "1e3", "stock": "007"}',
    ])))
    assert (rows[1].price, rows[1].stock, rows[1].reason) == (D("19.50"), 4, None)
    assert rows[2].price is None and rows[2].reason == "bad_number"
    assert (rows[3].price, rows[3].stock, rows[3].reason) == (D("670.13"), -3, None)
    assert (rows[4].price, rows[4].stock, rows[4].reason) == (D("7.56"), None, "bad_number")
    assert (rows[5].price, rows[5].stock, rows[5].reason) == (None, None, None)
    assert rows[6].reason == "bad_number" and rows[6].stock is None
    assert rows[7].reason == "missing_name"
    assert (rows[8].price, rows[8].stock, rows[8].reason) == (None, 7, "bad_number")


def test_purchase_ids_and_methods(spark):
    rows = by_id(rq.decode_purchases(feed(spark, [
        '{"customerId": "12", "productId": 7, "price": 1469.0, "method": " cash"}',
        '{"customerId": "guest", "productId": 7, "price": "5", "method": "Card"}',
        '{"customerId": 12.0, "productId": "٣", "price": "free", "method": 5}',
        '{"customerId": 12, "productId": 7, "price": null}',
        '{"customerId": 99999999999999999999, "productId": 1, "price": 1}',
    ])))
    assert (rows[1].customer_id, rows[1].product_id, rows[1].price, rows[1].method, rows[1].reason) == \
        (12, 7, D("1469.00"), " cash", None)
    assert rows[2].customer_id is None and rows[2].reason == "bad_number"
    assert rows[3].customer_id is None and rows[3].product_id is None and rows[3].price is None
    assert rows[3].method == "5" and rows[3].reason == "bad_number"
    assert rows[4].method is None and rows[4].price is None and rows[4].reason is None
    assert rows[5].reason == "bad_number"


def test_redelivered_requests_count_once(spark):
    df = spark.createDataFrame([(1, T0, T0, "{}"), (1, T0, T0, "{}"), (2, T0, T0, None)], REQUEST_FEED)
    assert rq.decode_purchases(df).count() == 2


def test_delete_refs(spark):
    refs = ["12", " 12", "12.0", "０１", "null", "2147483648", "-5", "0", "2147483647"]
    df = spark.createDataFrame([(i, T0, r) for i, r in enumerate(refs, 1)], DELETE_FEED)
    got = {r.request_id: r.product_id for r in rq.decode_deletes(df).collect()}
    assert got == {1: 12, 2: None, 3: None, 4: None, 5: None, 6: None, 7: -5, 8: 0, 9: 2147483647}


def test_parse_requests_splits_accepted_and_rejected(spark):
    df = feed(spark, ['{"firstName": "A"}', '{"firstName": ""}', "x"])
    accepted, rejected = rq.parse_requests(df, "signup")
    assert [r.request_id for r in accepted.collect()] == [1]
    assert sorted(r.reason for r in rejected.collect()) == ["bad_json", "missing_name"]


def test_a_body_is_one_json_object_and_nothing_else(spark):
    rows = by_id(rq.decode_signups(feed(spark, [
        '{"firstName":"A"} trailing', '{"firstName":"A"}{"x":1}', '{"firstName":"A"},{"x":1}', ' {"firstName":"A"} ',
        '{"firstName":"A","firstName":"B"}', '{"firstName":12345678901234567890123456789012345678901234567890}',
        '{"firstName":{"b":1,"a":2}}', '{"firstName":100.0}', "", '"~end"'])))
    assert [rows[i].reason for i in (1, 2, 3, 9, 10)] == ["bad_json"] * 5
    assert [rows[i].first_name for i in (4, 5, 6, 7, 8)] == [
        "A", "B", "12345678901234567890123456789012345678901234567890", '{"b":1,"a":2}', "100.0"]


def test_each_number_is_parsed_once(spark):
    plan = rq.decode_purchases(feed(spark, ['{"customerId": "1"}']))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 3  # customer, product and price
