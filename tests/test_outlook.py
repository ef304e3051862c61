"""Trading rules, outlooks, co-movement, trends, id suggestions, repairs and field history against plain computations."""

from __future__ import annotations

import datetime as dt
import math
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quotebook.operators.comovement import co_moving_coins, returns_by_day
from quotebook.operators.documents import document_fields, field_history
from quotebook.operators.identifiers import suggest_ids
from quotebook.operators.trends import divide
from quotebook.plans import loading, maintenance, reports
from quotebook.plans import report_sql as sql
from quotebook.sources.schemas import COIN_RAW, SNAPSHOT_LANDING
from tests.compare import assert_same_rows, duckdb_rows

CASES = {
    "strategy": (reports.drop_strategy_backtest, sql.DROP_STRATEGY_BACKTEST_SQL),
    "ranges": (reports.price_range_outlook, sql.PRICE_RANGE_OUTLOOK_SQL),
    "co_moving": (reports.co_moving_coins, sql.CO_MOVING_COINS_SQL),
    "ids": (reports.unknown_coin_ids, sql.UNKNOWN_COIN_IDS_SQL),
    "glitches": (maintenance.glitch_repair_job, sql.GLITCH_REPAIR_JOB_SQL),
}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_sql(spark, request, name, folder):
    tables_dir = request.getfixturevalue(folder)
    job, query = CASES[name]
    result, (columns, expected) = job(spark, tables_dir), duckdb_rows(tables_dir, query)
    assert result.columns == columns
    assert_same_rows([tuple(r) for r in result.collect()], expected, 8)


def panel(spark, **prices):
    start = dt.date(2022, 1, 1)
    rows = [(coin, start + dt.timedelta(days=i), p, None) for coin, series in prices.items() for i, p in enumerate(series)]
    return spark.createDataFrame(rows, COIN_RAW)


def test_co_movement_across_blocks_and_constant_returns(spark):
    rng = np.random.default_rng(1)
    series = {f"c{i:02}": np.exp(np.cumsum(rng.normal(0, 0.05, 40))).tolist() for i in range(9)}
    series |= {"copy": [p * 3 for p in series["c00"]], "flat": [1.0] * 40, "doubling": [2.0 ** i for i in range(40)]}
    rows = panel(spark, **series)
    whole, cut = (co_moving_coins(rows, 4, 20, block).collect() for block in (400, 3))
    assert_same_rows([tuple(r) for r in cut], [tuple(r) for r in whole], 9)
    assert {r.coin_id for r in whole} == set(series) - {"flat", "doubling"}
    assert {(r.other_id, round(r.correlation, 9)) for r in whole if r.coin_id == "copy" and r.rank == 1} == {("c00", 1.0)}


def test_series_are_laid_out_without_an_object_for_each_day():
    days = pa.chunked_array([[[3, 5], [4]], [[7]]], pa.list_(pa.int32()))
    gains = pa.chunked_array([[[0.3, 0.5], [0.4]], [[0.7]]], pa.list_(pa.float64()))
    nan = np.nan
    np.testing.assert_array_equal(returns_by_day(days, gains), [[0.3, nan, 0.5, nan, nan], [nan, 0.4, nan, nan, nan], [nan, nan, nan, nan, 0.7]])
    many = np.arange(0, 300 * 1000 + 1, 1000, dtype=np.int32)
    days = pa.chunked_array([pa.ListArray.from_arrays(many, np.tile(np.arange(1000, dtype=np.int32), 300))])
    gains = pa.chunked_array([pa.ListArray.from_arrays(many, np.linspace(0, 1, 300 * 1000))])
    tracemalloc.start()
    table = returns_by_day(days, gains)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert table.shape == (300, 1000) and peak < 5 * table.nbytes


def line_cost(x, y):
    if len(x) < 3:
        return 1.0
    return 1.0 + float(np.square(y - np.polyval(np.polyfit(x - x.mean(), y, 1), x - x.mean())).sum())


def test_trends_are_the_cheapest_division():
    rng = np.random.default_rng(4)
    for n in [1, 2, 3, *rng.integers(4, 40, 12).tolist()]:
        x = np.cumsum(rng.integers(1, 4, n)).astype(float)
        y = np.cumsum(rng.normal(0, 1, n)) * rng.choice([0.3, 2])
        best = [0.0]
        for end in range(1, n + 1):
            best.append(min(best[s] + line_cost(x[s:end], y[s:end]) for s in range(end)))
        firsts = divide(x, y, 1.0)
        assert firsts[0] == 0 and firsts == sorted(set(firsts))
        assert math.isclose(sum(line_cost(x[a:b], y[a:b]) for a, b in zip(firsts, [*firsts[1:], n])), best[n], rel_tol=1e-7)


def test_trends_of_a_table(spark, odd):
    found = reports.price_trends(spark, odd).collect()
    points = spark.read.parquet(f"{odd}/coin_raw.parquet").where("price > 0 and not isnan(price) and price < double('Infinity')")
    assert sum(r.n_points for r in found) == points.count()
    assert all((r.daily_growth is None) == (r.n_points == 1) and r.start_date <= r.end_date for r in found)


def test_suggestions_for_typos(spark):
    asked = spark.createDataFrame([(" BitCoin ",), ("bitconi",), ("x",), ("ehter",), ("zzzzzz",), ("é",)], "coin_id string")
    known = spark.createDataFrame([("bitcoin",), ("ether",), ("other",), ("ab",), ("",)], "coin_id string")
    found = {r.coin_id: (r.suggested_id, r.distance, r.n_candidates) for r in suggest_ids(asked, known).collect()}
    assert found == {" BitCoin ": ("bitcoin", 0, 1), "bitconi": ("bitcoin", 2, 1), "x": ("", 1, 1), "ehter": ("ether", 2, 1),
                     "zzzzzz": (None, None, 0), "é": ("", 1, 1)}


def test_fields_of_documents(spark):
    assert document_fields('{"a": {"b.c": [1, {"d": null}], "": "x"}, "a": NaN, "\\u0062": true}') == {
        ("a", "object"), ("a.b.c", "list"), ("a.b.c[]", "number"), ("a.b.c[]", "object"), ("a.b.c[].d", "null"), ("a.", "string"),
        ("a", "number"), ("b", "boolean")}
    for text in ("[]", "", "{} {}", '{"a": Infinity}', "{", "7"):
        assert document_fields(text) == set()
    at = [dt.datetime(2022, 1, 1), dt.datetime(2022, 1, 3, 4, 5, 6, 7)]
    rows = [("a", None, '{"x": 1}', 1, 200, at[1]), ("a", None, '{"x": 2}', 1, 200, at[0]), ("b", None, '{"x": 2}', 1, 404, at[0]),
            (None, None, None, 1, 200, at[0])]
    landing = spark.createDataFrame(rows, SNAPSHOT_LANDING).repartition(3)
    assert [tuple(r) for r in field_history(landing).collect()] == [("x", "number", 2, *at)]


def test_repaired_days_are_logged_and_a_repeated_run_changes_nothing(spark, work_dir):
    stored = loading.StoredTables(work_dir)
    loading.seed_tables(spark, stored, panel(spark, a=[5.0, 5.1, 0.0, 5.2, 5.3]), None)
    documents = [(p, f'{{"market_data": {{"current_price": {{"usd": {p}}}}}}}') for p in (0.0, 5.4, 90.0)]
    landing = spark.createDataFrame([("a", dt.date(2022, 1, 3), text, seq, 200, dt.datetime(2022, 1, 4))
                                     for seq, (_, text) in enumerate(documents)], SNAPSHOT_LANDING)
    assert [tuple(r)[2:] for r in loading.repair_glitches(spark, stored, landing, 1).collect()] == [(0.0, 5.1, 5.4)]
    assert loading.repair_glitches(spark, stored, landing, 1).count() == 0
    assert loading.read_daily(spark, stored).where(F.col("price") == 5.4).first().response == documents[1][1]
    assert [(r.max_price, r.min_price) for r in loading.read_monthly(spark, stored).collect()] == [(5.4, 5.0)]
    log = spark.read.parquet(stored.restatements).collect()
    assert [(r.old_price, r.price, r.arrival_seq) for r in log] == [(0.0, 5.4, 1)]
