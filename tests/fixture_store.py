"""A small store with the awkward cases: an order without customer, a line without product,
NULL names and stock, price ties, lower-case status and several payments per order.
All rows are made up for the tests."""

from datetime import datetime
from decimal import Decimal as D

from kassaflow.sources.store import CUSTOMERS, ORDER_DETAILS, ORDER_HEADERS, PAYMENTS, PRODUCTS, REQUEST_FEED, Store


def ts(s: str) -> datetime:
    return datetime.fromisoformat(s)


CUSTOMER_ROWS = [
    (1, "Ann", "Zorin", "ann@example.com", "555-01", ts("2024-01-01")),
    (2, "Борис", "Abel", "b@example.com", "555-02", ts("2024-01-03")),
    (3, "Cy", None, None, None, ts("2024-01-03")),
]
PRODUCT_ROWS = [
    (10, "Cable", D("5.00"), 3),
    (11, "Cable", D("7.50"), 0),
    (12, "Mouse", D("20.00"), None),
    (13, "Desk", D("1200.50"), 1),
    (14, "Lamp 50%", D("5.00"), -1),
]
ORDER_ROWS = [
    (100, 1, ts("2024-02-01"), "Paid", D("212.50")),
    (101, 1, ts("2024-02-02"), "New", D("0.00")),
    (102, 2, ts("2024-02-02"), "New", D("30.00")),
    (103, 99, ts("2024-02-03"), "Paid", D("7.50")),
    (104, 2, ts("2024-02-04"), "paid", None),
]
LINE_ROWS = [
    (100, 12, 10, D("20.00"), D("200.00")),
    (100, 10, 1, D("5.00"), D("5.00")),
    (100, 11, 1, D("7.50"), D("7.50")),
    (102, 12, 1, D("20.00"), D("20.00")),
    (102, 77, 1, D("5.00"), D("5.00")),
    (103, 11, 1, D("7.50"), D("7.50")),
    (104, 12, 1, D("20.00"), D("20.00")),
    (104, 10, 1, D("5.00"), D("5.00")),
]
PAYMENT_ROWS = [
    (100, D("212.50"), "Card"),
    (102, D("1.00"), "kaspi"),
    (102, D("2.00"), "Cash"),
    (103, D("7.50"), "Cash"),
]
# Purchase bodies as a checkout page would send them (made up).
PURCHASE_ROWS = [
    (1, ts("2024-03-01"), ts("2024-03-01"), '{"customerId": 3, "productId": 11, "price": 6.25, "method": "CARD"}'),
    (2, ts("2024-03-01"), ts("2024-03-01"), '{"customerId": 1, "productId": 10, "price": 5.00, "method": " cash"}'),
    (3, ts("2024-03-01"), ts("2024-03-01"), '{"customerId": 1, "productId": 10, "price": 5.00, "method": null}'),
    (4, ts("2024-03-01"), ts("2024-03-01"), '{"customerId": 99, "productId": 10, "price": 5.00, "method": "Cash"}'),
    (5, ts("2024-03-01"), ts("2024-03-01"), '{"customerId": 1, "productId": 77, "price": 5.00, "method": "Cash"}'),
    (6, ts("2024-03-01"), ts("2024-03-01"), '{"customerId": 1, "productId": 10, "price": null, "method": "Cash"}'),
    (7, ts("2024-03-01"), ts("2024-03-01"), '{"customerId": "3", "productId": "11", "price": "6.25", "method": "CARD"}'),
]


def store(spark) -> Store:
    return Store(
        customers=spark.createDataFrame(CUSTOMER_ROWS, CUSTOMERS),
        products=spark.createDataFrame(PRODUCT_ROWS, PRODUCTS),
        order_headers=spark.createDataFrame(ORDER_ROWS, ORDER_HEADERS),
        order_details=spark.createDataFrame(LINE_ROWS, ORDER_DETAILS),
        payments=spark.createDataFrame(PAYMENT_ROWS, PAYMENTS),
    )


def empty_store(spark) -> Store:
    return Store(*[spark.createDataFrame([], s) for s in (CUSTOMERS, PRODUCTS, ORDER_HEADERS, ORDER_DETAILS, PAYMENTS)])


def purchases(spark):
    return spark.createDataFrame(PURCHASE_ROWS, REQUEST_FEED)
