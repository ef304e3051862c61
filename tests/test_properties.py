"""Invariances: row order, partitioning and other coins never change a coin's result."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st

from quotebook.operators import features, rebound, risk
from quotebook.sources.schemas import COIN_RAW, HOLIDAY_CALENDAR
from tests.compare import normalise

DAY0 = dt.date(2022, 1, 1)

prices = st.lists(st.one_of(st.none(), st.just(float("nan")), st.just(0.0),
                            st.floats(min_value=0.01, max_value=1e6)), min_size=1, max_size=25)


def frame(spark, series: dict[str, list], partitions: int, reverse: bool):
    rows = []
    for coin, values in series.items():
        for i, p in enumerate(values):
            cap = None if p is None else p * 10
            doc = json.dumps({"market_data": {"current_price": {"usd": p},
                                              "market_cap": {"usd": cap},
                                              "total_volume": {"usd": cap}}}, allow_nan=True)
            rows.append((coin, DAY0 + dt.timedelta(days=2 * i), p, doc))
    if reverse:
        rows.reverse()
    return spark.createDataFrame(rows, COIN_RAW).repartition(partitions)


def outputs(spark, df):
    cal = spark.createDataFrame([("US", DAY0, "x")], HOLIDAY_CALENDAR)
    return {
        "rebound": normalise(map(tuple, rebound.rebound_report(df, "2022-01-01", "2022-03-31")
                                 .collect())),
        "risk": normalise(map(tuple, risk.risk_level(df).collect())),
        "features": normalise(map(tuple, features.feature_table(df, cal).drop("response")
                                  .collect())),
    }


def only(result: dict, coin: str) -> dict:
    return {k: {row: n for row, n in v.items() if row[0] == coin} for k, v in result.items()}


@settings(max_examples=6, deadline=None)
@given(a=prices, b=prices, partitions=st.integers(1, 5))
def test_order_partitioning_and_other_coins_change_nothing(spark, a, b, partitions):
    alone = outputs(spark, frame(spark, {"a": a}, 1, False))
    together = outputs(spark, frame(spark, {"a": a, "b": b}, partitions, True))
    assert only(together, "a") == alone


def test_maintained_monthly_equals_recomputation(spark, sf0001, work_dir):
    """From empty tables, loading the landing in batches keeps the monthly table exact."""
    from pyspark.sql import functions as F

    from quotebook.operators.monthly import monthly_min_max
    from quotebook.plans import loading
    from quotebook.plans.loading import StoredTables
    from quotebook.sources.tables import read_table

    stored = StoredTables(work_dir)
    loading.create_tables(spark, stored)
    landed = read_table(spark, sf0001, "snapshot_landing")
    cuts = sorted(landed.select(
        F.percentile_approx("arrival_seq", [0.3, 0.7])).collect()[0][0])
    bounds = [None, *cuts, None]
    for i in range(3):
        batch = landed
        if bounds[i] is not None:
            batch = batch.where(F.col("arrival_seq") > bounds[i])
        if bounds[i + 1] is not None:
            batch = batch.where(F.col("arrival_seq") <= bounds[i + 1])
        loading.load_batch(spark, stored, batch, i)
    daily = loading.read_daily(spark, stored)
    assert daily.count() == daily.select("coin_id", "date").distinct().count()
    maintained = normalise(map(tuple, loading.read_monthly(spark, stored).collect()))
    expected = normalise(map(tuple, monthly_min_max(daily).collect()))
    assert maintained == expected
