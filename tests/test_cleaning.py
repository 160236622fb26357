"""Edge values of the text readers, list tokens, segments and report formatting."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from salesmart.functions.cleaning import currency_label, money_amount, month_start, repaired_date
from salesmart.functions.formatting import count_percent, format_count, format_money, money_percent
from salesmart.functions.lists import distinct_token_count
from salesmart.operators.bridges import explode_list_bridge
from salesmart.operators.features import count_segment, location_segment


def _one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_repaired_date(spark):
    got = _one_col(spark, ["0024-01-22", "0024-02-29", "1999-12-31", None, "", "2024-02-30", "14/03/2024",
                           " 2024-03-14"], repaired_date)
    assert got == [dt.date(2024, 1, 22), dt.date(2024, 2, 29), dt.date(1999, 12, 31), None, None, None, None,
                   dt.date(2024, 3, 14)]


def test_money_amount(spark):
    got = _one_col(spark, ["US$ 55 779,40", "1.234,56", "1234.56", "-5,00", "1,005", None, "n/a", "1,2,3",
                           "USD 74.867,36"], money_amount)
    assert got == [Decimal("55779.40"), Decimal("1234.56"), Decimal("123456.00"), Decimal("5.00"),
                   Decimal("1.01"), None, None, None, Decimal("74867.36")]


def test_currency_label(spark):
    assert _one_col(spark, ["US$ 55 779,40", "US$ 1.234,56", "12,50", "US$60 935,88"], currency_label) == [
        "US$", "US$ .", "", "US$"]


def test_month_start(spark):
    got = _one_col(spark, ["Jan-24", "JAN-24", "may-24", "January-24", "Sep-24"], month_start)
    assert got == [dt.date(2024, 1, 1), dt.date(2024, 1, 1), dt.date(2024, 5, 1), None, dt.date(2024, 9, 1)]


def test_location_bands(spark):
    got = _one_col(spark, [1, 2, 5, 6, 20, 21, 100, 101, 0, -1, None], location_segment, "bigint")
    assert got == ["1", "1-5", "1-5", "5-20", "5-20", "20-100", "20-100", "100+", "100+", "100+", "100+"]


LIST_VARIANTS = [
    # (text, distinct count, segment, bridge values)
    (None, None, "None", []),
    ("[]", 1, "1", [None]),
    ("['a']", 1, "1", ["a"]),
    ("['a', 'b']", 2, ">1", ["a", "b"]),
    ("['a', 'b', 'c']", 3, ">1", ["a", "b", "c"]),
    ("['a', 'a']", 2, ">1", ["a", "a"]),
    ("['a', 'b', 'b', 'c']", 3, ">1", ["a", "b", "b", "c"]),
    ("[\"Joe's\", 'x, y']", 3, ">1", ['"Joes"', "x", "y"]),
]


def test_list_counts_and_segments(spark):
    df = spark.createDataFrame([(v[0],) for v in LIST_VARIANTS], "x string")
    got = df.select(distinct_token_count("x").alias("n")).select("n", count_segment("n")).collect()
    assert [(r[0], r[1]) for r in got] == [(v[1], v[2]) for v in LIST_VARIANTS]


def test_bridge_values_and_keys(spark):
    df = spark.createDataFrame([("L1", v[0]) for v in LIST_VARIANTS], "lead_id string, x string")
    rows = explode_list_bridge(df, "lead_id", "x", "k", "v").collect()
    assert sorted((r["v"] or "") for r in rows) == sorted((v or "") for case in LIST_VARIANTS for v in case[3])
    keys = {r["v"]: r["k"] for r in explode_list_bridge(
        spark.createDataFrame([("L1", "['a', 'b']")], "lead_id string, x string"), "lead_id", "x", "k", "v"
    ).collect()}
    import hashlib

    assert keys["a"] == hashlib.sha256("L1['a'".encode()).hexdigest()
    assert keys["b"] == hashlib.sha256("L1'b']".encode()).hexdigest()
    repeated = explode_list_bridge(
        spark.createDataFrame([("L1", "['a', 'b', 'b', 'c']")], "lead_id string, x string"), "lead_id", "x", "k", "v"
    ).collect()
    b_keys = [r["k"] for r in repeated if r["v"] == "b"]
    assert len(b_keys) == 2 and b_keys[0] == b_keys[1]


def test_formatting(spark):
    df = spark.createDataFrame(
        [(0, 0, Decimal("0")), (1234567, 1, Decimal("-1234.5")), (2, 8, Decimal("1234.4"))],
        "n bigint, d bigint, m decimal(38,6)",
    )
    got = df.select(format_count("n"), format_money("m")).collect()
    assert [tuple(r) for r in got] == [("0", "$0"), ("1,234,567", "-$1,235"), ("2", "$1,234")]
    rates = spark.createDataFrame([(1, 40), (1, 1), (2, 3), (0, 0)], "a bigint, b bigint").select(
        count_percent("a", "b")
    ).collect()
    assert [r[0] for r in rates] == [3, 100, 67, None]
    money = spark.createDataFrame(
        [(Decimal("4700"), Decimal("2500")), (Decimal("-1"), Decimal("8")), (Decimal("1"), Decimal("0"))],
        "r decimal(38,6), c decimal(38,6)",
    ).select(money_percent("r", "c")).collect()
    assert [r[0] for r in money] == [188, -13, None]


def test_strict_reading_raises_on_unreadable_text(spark):
    import pytest
    from pyspark.errors import PySparkException

    df = spark.createDataFrame([("2024-02-30",)], "x string")
    with pytest.raises(PySparkException):
        df.select(repaired_date("x", on_error="raise")).collect()
    ok = spark.createDataFrame([("0024-01-22",)], "x string").select(repaired_date("x", on_error="raise")).first()[0]
    assert ok == dt.date(2024, 1, 22)
    with pytest.raises(PySparkException):
        spark.createDataFrame([("n/a",)], "x string").select(money_amount("x", on_error="raise")).collect()
