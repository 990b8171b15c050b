"""Number binding and money formatting against plain-Python statements of the same rules."""

import random
import re
from decimal import ROUND_HALF_UP, Decimal

from kassaflow.functions import text as tx
from kassaflow.functions.parsing import decimal_from_text, integer_from_text

ALPHABET = list("0123456789") * 4 + ["-", ".", " ", "+", "e", ",", "٣", "１", "x", "\n"]


def random_texts(n, seed):
    rnd = random.Random(seed)
    out = ["", "0", "-0", "007", "2147483647", "2147483648", "-2147483648", "-2147483649",
           "9223372036854775807", "9223372036854775808", "1.005", "670.125", "-0.005", "1.", ".5", "12\n"]
    for _ in range(n):
        out.append("".join(rnd.choice(ALPHABET) for _ in range(rnd.randint(1, 12))))
    return out


def py_int(text, bits):
    if re.fullmatch(r"-?[0-9]+", text) is None:
        return None
    v = int(text)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def py_dec(text):
    if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text) is None:
        return None
    v = Decimal(text).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return v if abs(v) < Decimal(10) ** 16 else None


def test_number_binding_matches_rule(spark):
    texts = random_texts(600, 3)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", integer_from_text("t", "int").alias("i32"), integer_from_text("t", "bigint").alias("i64"),
                     decimal_from_text("t").alias("d")).collect()
    for r in rows:
        t = texts[r.i]
        assert r.i32 == py_int(t, 32), t
        assert r.i64 == py_int(t, 64), t
        assert r.d == py_dec(t), t


def py_money(v: Decimal) -> str:
    s = f"{v:,.2f}".rstrip("0").rstrip(".")
    return f"{s} ₸"


def py_plain(v: Decimal) -> str:
    s = f"{v:.2f}".rstrip("0").rstrip(".")
    return f"{s} ₸"


def test_money_formats_match_rule(spark):
    rnd = random.Random(8)
    values = [Decimal(0), Decimal("-0.50"), Decimal("1200.50"), Decimal("999999.99"), Decimal("1000000")]
    values += [Decimal(rnd.randint(-10**9, 10**9)) / 100 for _ in range(400)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v decimal(18,2)")
    rows = df.select("i", tx.money("v").alias("m"), tx.plain_price("v").alias("p")).collect()
    for r in rows:
        v = values[r.i]
        assert r.m == py_money(v), v
        assert r.p == py_plain(v), v
