"""Price labels round from the exact binary value, as Python's ``round`` does."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotebook.functions.labels import price_label


def python_label(x: float) -> str:
    rounded = round(x, 2)
    text = format(Decimal(repr(rounded)), "f")
    if "." not in text:
        text += ".0"
    return "$ " + text


def labels(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "p double")
    return [r.label for r in df.select(price_label(F.col("p")).alias("label")).collect()]


def test_known_labels(spark):
    values = [12.0, 0.07, 2.675, 1.005, 0.125, 0.375, 1234567.891, 0.0, 3.5265e-06, 40834.47844]
    assert labels(spark, values) == [python_label(v) for v in values]
    assert labels(spark, [2.675])[0] == "$ 2.67"


def test_null_and_nan_have_no_label(spark):
    assert labels(spark, [None, float("nan")]) == [None, None]


def test_huge_prices_print_whole(spark):
    values = [2.0 ** 53, 2.0 ** 60, 1e20, -3e17]
    for value, label in zip(values, labels(spark, values)):
        digits = label.removeprefix("$ ")
        assert digits.endswith(".0") and "E" not in digits and "e" not in digits
        assert float(digits) == value


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(
    st.floats(min_value=0, max_value=1e9, allow_nan=False),
    st.integers(min_value=0, max_value=10**7).map(lambda k: k / 1000),
    st.integers(min_value=0, max_value=10**6).map(lambda k: k / 200)), min_size=1, max_size=30))
def test_labels_match_python_rounding(spark, values):
    assert labels(spark, values) == [python_label(v) for v in values]


def test_recent_price_series_against_brute_force(spark, odd):
    """Whole-table check: trailing window, NaN as NULL, labels and order."""
    import datetime as dt
    import math

    from quotebook.plans import reports
    from tests.compare import duckdb_rows

    as_of = dt.date(2023, 11, 30)
    _, rows = duckdb_rows(odd, "SELECT date, coin_id, price FROM coin_raw")
    expected = []
    for day, coin, price in rows:
        if day > as_of - dt.timedelta(days=30):
            if price is not None and math.isnan(price):
                price = None
            expected.append((day, coin, price, None if price is None else python_label(price)))
    expected.sort(key=lambda r: (r[0], r[1]))
    got = [tuple(r) for r in reports.recent_price_series(spark, odd, as_of=str(as_of)).collect()]
    assert got == expected
