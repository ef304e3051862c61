"""Small hand-built series whose results follow directly from the rules."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from quotebook.functions import dates as D
from quotebook.functions.json_fields import json_market_cap, json_price, json_volume
from quotebook.operators import backfill, calendar, features, forecast, rebound, risk, series
from quotebook.plans import loading
from quotebook.plans.loading import StoredTables
from quotebook.sources import landing as landing_src
from quotebook.sources.schemas import COIN_RAW, HOLIDAY_CALENDAR, SNAPSHOT_LANDING

START = dt.date(2022, 1, 1)


def doc(price=None, cap=None, volume=None) -> str:
    market = {}
    if price is not None:
        market["current_price"] = {"usd": price}
    if cap is not None:
        market["market_cap"] = {"usd": cap}
    if volume is not None:
        market["total_volume"] = {"usd": volume}
    return json.dumps({"market_data": market})


def panel(spark, prices, coin="a", start=START, step=1, caps=None):
    caps = caps or [None] * len(prices)
    rows = [(coin, start + dt.timedelta(days=i * step), p, doc(p, c))
            for i, (p, c) in enumerate(zip(prices, caps))]
    return spark.createDataFrame(rows, COIN_RAW)


# Rebounds -----------------------------------------------------------------

REBOUND_CASES = [
    ([11, 10, 9, 8, 10, 9, 7, 6, 4, 7], [0, 1, 2, 3, 2, 2, 2, 3, 3, 2], 2.5, 0.5),
    ([10, 9, 8, 10, 9, 7, 6, 4, 7], [0, 1, 2, 2, 2, 2, 3, 3, 2], 3.0, 0.75),
    ([5, 4, 4, 3, 2, 3], [0, 1, 1, 2, 2, 2], None, None),
    ([5, 4, 3, 2], [0, 1, 2, 3], None, None),
]


@pytest.mark.parametrize("prices,drops3,nominal,fraction", REBOUND_CASES)
@pytest.mark.parametrize("step", [1, 3])
def test_rebounds(spark, prices, drops3, nominal, fraction, step):
    df = panel(spark, [float(p) for p in prices], step=step)
    end = str(START + dt.timedelta(days=len(prices) * step))
    rows = rebound.rebound_rows(df, str(START), end).orderBy("date").collect()
    assert [r.drops3 for r in rows] == drops3
    report = rebound.rebound_report(df, str(START), end).collect()[0]
    assert report.avg_nominal_increase == nominal
    assert report.avg_percentage_increase == fraction


def test_latest_market_cap_keeps_null_on_last_day(spark):
    df = panel(spark, [1.0, 2.0, 3.0], caps=[5.0, 6.0, None])
    report = rebound.rebound_report(df, "2022-01-01", "2022-01-31").collect()[0]
    assert report.current_market_cap is None


def test_range_is_applied_before_windows(spark):
    prices = [11.0, 10.0, 9.0, 8.0, 10.0, 9.0, 7.0, 6.0, 4.0, 7.0]
    df = panel(spark, prices)
    later = rebound.rebound_report(df, "2022-01-02", "2022-01-31").collect()[0]
    assert later.avg_nominal_increase == 3.0


# Risk -----------------------------------------------------------------------

RISK_CASES = [
    ([100, 70, 50], "High Risk"),
    ([100, 90, 80], "Medium Risk"),
    ([100, 90, 81], "Low Risk"),
    ([100, 120, 40], "High Risk"),
    ([100, 1], "Low Risk"),
    ([0, 5, 5], "Low Risk"),
]


@pytest.mark.parametrize("prices,label", RISK_CASES)
def test_risk_tiers(spark, prices, label):
    df = panel(spark, [float(p) for p in prices])
    assert risk.risk_level(df).collect()[0].risk_level == label


def test_nan_price_is_null_for_risk(spark):
    df = panel(spark, [100.0, float("nan"), 40.0, 45.0])
    # 40/100 is the only ratio whose divisor is a real price; NaN leaves a hole.
    assert risk.risk_level(df).collect()[0].risk_level == "High Risk"


# Rolling statistics -----------------------------------------------------------

def test_rolling_needs_seven_values(spark):
    rows = features.rolling_price_stats(panel(spark, [float(p) for p in range(1, 9)])) \
                   .orderBy("date").collect()
    assert [r.r7_price_trend for r in rows[:6]] == [None] * 6
    assert rows[6].r7_price_trend == 4.0 and rows[7].r7_price_trend == 5.0
    assert rows[6].r7_price_variance == pytest.approx(14 / 3)
    assert rows[7].r7_price_variance == pytest.approx(14 / 3)


def test_rolling_with_leading_null(spark):
    prices = [None] + [float(p) for p in range(2, 9)]
    rows = features.rolling_price_stats(panel(spark, prices)).orderBy("date").collect()
    assert rows[6].r7_price_trend is None
    assert rows[7].r7_price_trend == 5.0


# Calendar -----------------------------------------------------------------------

def test_calendar_and_holiday_flags(spark):
    cal = spark.createDataFrame([("US", dt.date(2022, 1, 17), "MLK"),
                                 ("CN", dt.date(2022, 2, 1), "New Year"),
                                 ("CN", dt.date(2022, 2, 1), None)], HOLIDAY_CALENDAR)
    days = spark.createDataFrame([(dt.date(2022, 1, 15),), (dt.date(2022, 1, 17),),
                                  (dt.date(2022, 2, 1),)], "date date")
    parts = {r.date: r for r in calendar.calendar_features(days).collect()}
    assert [parts[d].day_of_week for d in sorted(parts)] == [5, 0, 1]
    assert [parts[d].weekend for d in sorted(parts)] == [1, 0, 0]
    flags = {r.date: (r.us_holiday, r.cn_holiday)
             for r in calendar.holiday_flags(days, cal).collect()}
    assert [flags[d] for d in sorted(flags)] == [(0, 0), (1, 0), (0, 1)]
    both_us = {r.date: (r.us_holiday, r.cn_holiday) for r in calendar.holiday_flags(
        days, cal, {"us_holiday": "US", "cn_holiday": "US"}).collect()}
    assert [both_us[d] for d in sorted(both_us)] == [(0, 0), (1, 1), (0, 0)]
    clean = {(r.country, r.date): r.holiday_names
             for r in calendar.clean_calendar(cal).collect()}
    assert clean[("CN", dt.date(2022, 2, 1))] == ["New Year"]


# Dates and documents ----------------------------------------------------------------

def test_request_spine_and_rejects(spark):
    requests = spark.createDataFrame([
        (1, "a", None, "2020-02-28", "2020-03-01"),
        (2, "a", None, "2021-1-5", "2021-1-5"),
        (3, "a", None, "2021-01-06", "2021-01-05"),
        (4, "a", None, "2021-01-05", None),
        (5, "a", "2021-3-7", "bad", "worse"),
        (6, None, "2021-03-07", None, None),
        (7, "a", "2021-02-30", None, None),
        (8, "a", " 2021-03-07", None, None),
        (9, "a", "", "", ""),
        (10, "a", None, "2021/01/01", "2021-01-02"),
        (11, "", "2021-03-07", None, None),
    ], "request_id long, coin_id string, date string, start_date string, end_date string")
    days = {}
    for r in backfill.date_spine(requests).collect():
        days.setdefault(r.request_id, []).append(r.date)
    assert len(days[1]) == 3 and days[2] == [dt.date(2021, 1, 5)]
    assert days[5] == [dt.date(2021, 3, 7)]
    reasons = {r.request_id: r.reason for r in backfill.request_rejects(requests).collect()}
    assert reasons == {3: "reversed_range", 4: "half_range", 6: "no_coin", 7: "bad_date",
                       8: "bad_date", 9: "no_dates", 10: "bad_range", 11: "no_coin"}


def test_strict_date_parsing(spark):
    texts = ["2021-3-7", "2021-02-30", " 2021-03-07", "2021/03/07", "07-03-2021",
             "2020-02-29", "2021-13-01", "0000-01-01", None, "2021-03-07 "]
    got = [r.d for r in spark.createDataFrame([(t,) for t in texts], "t string")
           .select(D.strict_date(F.col("t")).alias("d")).collect()]
    assert got == [dt.date(2021, 3, 7), None, None, None, None, dt.date(2020, 2, 29),
                   None, None, None, None]


def test_month_bounds_and_trailing_filter(spark):
    df = spark.createDataFrame([(dt.date(2021, 12, 31),)], "date date")
    lo, hi = D.month_bounds("date")
    row = df.select(lo.alias("lo"), hi.alias("hi")).collect()[0]
    assert (row.lo, row.hi) == (dt.date(2021, 12, 1), dt.date(2022, 1, 1))
    days = spark.createDataFrame([("a", dt.date.fromisoformat(d), 1.0, None) for d in
                                  ["2022-03-15", "2022-03-16", "2022-04-15"]], COIN_RAW)
    kept = [r.date for r in series.recent_price_series(days, "2022-04-14").collect()]
    assert kept == [dt.date(2022, 3, 16), dt.date(2022, 4, 15)]


def test_document_extraction(spark):
    # Made-up documents covering the shapes the vendor is known to send.
    texts = ["{}", "{not json", json.dumps({"market_data": {"current_price": {"eur": 1}}}),
             '{"market_data": {"current_price": {"usd": 3}}}',
             '{"market_data": {"current_price": {"usd": NaN}, "total_volume": {"usd": 5}}}',
             '{"market_data": {"current_price": {"usd": "4.5"}}}', None]
    rows = spark.createDataFrame([(t,) for t in texts], "r string").select(
        json_price("r").alias("p"), json_volume("r").alias("v"),
        json_market_cap("r").alias("c")).collect()
    assert [r.p for r in rows] == [None, None, None, 3.0, None, None, None]
    assert rows[4].v == 5.0


# Loading -------------------------------------------------------------------

def landing_rows(spark, batch, seq):
    return spark.createDataFrame(
        [(coin, dt.date.fromisoformat(day), doc(price), seq, 200,
          dt.datetime(2022, 3, 1, 3, 0)) for coin, day, price in batch], SNAPSHOT_LANDING)


BATCH_1 = [("a", "2022-01-30", 10.0), ("a", "2022-01-31", 12.0), ("b", "2022-01-31", 7.0)]
BATCH_2 = [("a", "2022-01-31", 99.0), ("a", "2022-01-15", 4.0), ("a", "2022-02-01", 20.0)]


def test_load_batches_first_write_wins_and_replays(spark, work_dir):
    stored = StoredTables(work_dir)
    loading.create_tables(spark, stored)
    one, two = landing_rows(spark, BATCH_1, 1), landing_rows(spark, BATCH_2, 2)

    def state():
        daily = sorted((r.coin_id, str(r.date), r.price)
                       for r in loading.read_daily(spark, stored).collect())
        monthly = sorted((r.coin_id, str(r.year_month), r.max_price, r.min_price)
                         for r in loading.read_monthly(spark, stored).collect())
        return daily, monthly

    loading.load_batch(spark, stored, one, 1)
    loading.load_batch(spark, stored, two, 2)
    daily, monthly = state()
    assert len(daily) == 5 and ("a", "2022-01-31", 12.0) in daily
    assert monthly == [("a", "2022-01-01", 12.0, 4.0), ("a", "2022-02-01", 20.0, 20.0),
                       ("b", "2022-01-01", 7.0, 7.0)]
    loading.load_batch(spark, stored, two, 2)
    loading.load_batch(spark, stored, one, 1)
    assert state() == (daily, monthly)

    landed_dir = f"{work_dir}/landing"
    landing_src.land_documents(one, landed_dir)
    landing_src.land_documents(two, landed_dir)
    landing_src.land_documents(two, landed_dir)
    latest = {(r.coin_id, str(r.date)): r.response for r in landing_src.latest_documents(
        landing_src.read_landed(spark, landed_dir)).collect()}
    assert json.loads(latest[("a", "2022-01-31")])["market_data"]["current_price"]["usd"] == 99


def test_delete_can_empty_a_month(spark, work_dir):
    stored = StoredTables(work_dir)
    loading.create_tables(spark, stored)
    loading.load_batch(spark, stored, landing_rows(spark, BATCH_1 + BATCH_2, 1), 1)
    keys = spark.createDataFrame([("a", dt.date(2022, 2, 1)), ("b", dt.date(2022, 1, 1))],
                                 "coin_id string, year_month date")
    loading.delete_monthly_keys(spark, stored, keys)
    left = sorted((r.coin_id, str(r.year_month)) for r in loading.read_monthly(spark, stored)
                  .collect())
    assert left == [("a", "2022-01-01")]


# Forecast ---------------------------------------------------------------------

def ramp(spark, change_after=None):
    start = dt.date(2021, 12, 2)
    rows = []
    for i in range(40):
        day = start + dt.timedelta(days=i)
        price = float(i + 1)
        if change_after and day > change_after:
            price *= 3
        rows.append(("ramp", day, price, doc(price)))
    return spark.createDataFrame(rows, COIN_RAW)


def test_ramp_forecast_is_exact(spark):
    empty = spark.createDataFrame([], HOLIDAY_CALENDAR)
    training = forecast.model_training_set(ramp(spark), empty)
    splits = {r.split: r["count"] for r in training.groupBy("split").count().collect()}
    assert splits == {"train": 23, "test": 9}
    model = forecast.fit_per_coin(training).collect()[0]
    assert model.coefficients[:8] == pytest.approx([0.125] * 8, abs=1e-9)
    assert model.coefficients[8:] == pytest.approx([0.0] * 3, abs=1e-9)
    assert model.intercept == pytest.approx(4.5, abs=1e-9)
    rows = forecast.forecast_vs_actual(training) \
                   .orderBy("date").collect()
    assert [r.date for r in rows] == [dt.date(2022, 1, i) for i in range(1, 10)]
    assert [r.pred for r in rows] == pytest.approx([float(p) for p in range(32, 41)], abs=1e-9)
    assert [r.real for r in rows] == pytest.approx([float(p) for p in range(32, 41)], abs=1e-9)

    changed = forecast.model_training_set(ramp(spark, dt.date(2022, 1, 1)), empty)
    rows2 = forecast.forecast_vs_actual(changed) \
                    .orderBy("date").collect()
    assert [r.pred for r in rows2] == pytest.approx([r.pred for r in rows], abs=1e-9)
    assert [r.real for r in rows2] != [r.real for r in rows]


def test_coin_without_test_rows_yields_no_forecast(spark):
    empty = spark.createDataFrame([], HOLIDAY_CALENDAR)
    short = ramp(spark).where(F.col("date") <= "2021-12-31")
    training = forecast.model_training_set(short, empty)
    assert forecast.recursive_forecast(training).count() == 0


def test_gap_rows_count_rows_not_days(spark):
    df = panel(spark, [1.0, 2.0, 3.0], step=5)
    gaps = series.gap_runs(df).orderBy("gap_start").collect()
    assert [(r.gap_days, r.gap_start) for r in gaps] == [(4, dt.date(2022, 1, 2)),
                                                         (4, dt.date(2022, 1, 7))]


def test_max_drawdown_from_running_peak(spark):
    df = panel(spark, [100.0, 120.0, 60.0, None, 90.0, 30.0, 150.0])
    row = risk.max_drawdown(df).collect()[0]
    assert row.max_drawdown == pytest.approx(-0.75)
    assert row.trough_date == START + dt.timedelta(days=5)
    assert row.peak_price == 120.0
    flat = risk.max_drawdown(panel(spark, [None, 0.0, 0.0], coin="z")).collect()[0]
    assert flat.max_drawdown is None and flat.trough_date is None


def test_small_panel_operators(spark):
    df = panel(spark, [1.0, 2.0, 3.0], start=dt.date(2021, 12, 30))
    assert series.filter_key_month(df, "a", "2021-12-15").count() == 2
    assert series.filter_date_range(df, "2021-12-31", "2022-01-01").count() == 2
    assert series.distinct_keys(df).collect()[0].coin_id == "a"
    ranks = {r.date: r["rank"] for r in series.recency_rank(df).collect()}
    assert ranks[dt.date(2022, 1, 1)] == 1 and ranks[dt.date(2021, 12, 30)] == 3
    tiers = spark.createDataFrame([("a", "Low Risk")], "coin_id string, risk_level string")
    assert features.attach_risk_level(df, tiers).count() == 3
    assert series.align_on_key_date(df, df.select("coin_id", "date")).count() == 3
    split = forecast.time_split(df, "2021-12-31").orderBy("date").collect()
    assert [r.split for r in split] == ["train", "train", "test"]


def test_load_leaves_no_stage_folders(spark, work_dir):
    import os

    from quotebook.session import checkpoint_root

    root = checkpoint_root(spark).removeprefix("file:")
    before = {name for name in os.listdir(root) if name.startswith("monthly-")}
    stored = StoredTables(work_dir)
    loading.create_tables(spark, stored)
    loading.load_batch(spark, stored, landing_rows(spark, BATCH_1, 1), 1)
    after = {name for name in os.listdir(root) if name.startswith("monthly-")}
    assert after == before


def test_compaction_keeps_rows_and_merges_files(spark, work_dir):
    import glob

    stored = StoredTables(work_dir)
    loading.create_tables(spark, stored)
    for seq, batch in enumerate([BATCH_1, BATCH_2], start=1):
        loading.load_batch(spark, stored, landing_rows(spark, batch, seq), seq)
    before = sorted(map(tuple, loading.read_daily(spark, stored).collect()))
    month = f"{stored.coin_raw}/year_month=2022-01-01"
    assert len(glob.glob(f"{month}/*.parquet")) >= 2
    loading.compact_months(spark, stored, [dt.date(2022, 1, 1)])
    assert sorted(map(tuple, loading.read_daily(spark, stored).collect())) == before
    assert len(glob.glob(f"{month}/*.parquet")) == 1


def test_concurrent_fetch_keeps_answers_with_their_rows(spark):
    import random
    import time

    from quotebook.sources.fetch import fetch_snapshots

    def vendor(url: str):
        # Made-up answers for the test: the body echoes the URL after a random pause.
        time.sleep(random.random() / 200)
        return (404 if "bad" in url else 200), url

    plan = spark.createDataFrame(
        [(f"coin{i % 7}" if i % 11 else "bad", START + dt.timedelta(days=i), f"u/{i}/bad" if
          i % 11 == 0 else f"u/{i}") for i in range(200)], "coin_id string, date date, url string")
    rows = fetch_snapshots(plan, vendor, partitions=3, threads_per_task=8).collect()
    assert len(rows) == 200
    assert all(r.response == r.url for r in rows)
    assert {r.status for r in rows if "bad" in r.url} == {404}


def test_http_transport_reports_no_answer_as_status_zero(work_dir):
    from quotebook.sources.fetch import http_transport

    status, body = http_transport(timeout=1.0)(f"file://{work_dir}/no-such-document")
    assert (status, body) == (0, None)
