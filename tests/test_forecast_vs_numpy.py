"""Per-coin models and forecasts agree with a direct NumPy computation.

The training rows come from the expected-result SQL (DuckDB); the fit is solved
per coin with NumPy and the forecast recursion is replayed in plain Python.
"""

from __future__ import annotations

import calendar
import datetime as dt
from collections import defaultdict

import numpy as np
import pytest

from quotebook.operators.forecast import FEATURES
from quotebook.plans import report_sql as sql
from quotebook.plans import reports
from tests.compare import duckdb_rows


def brute_force(tables_dir: str):
    cols, rows = duckdb_rows(tables_dir, sql.MODEL_TRAINING_SET_SQL)
    idx = {c: i for i, c in enumerate(cols)}
    by_coin = defaultdict(list)
    for r in rows:
        by_coin[r[idx["coin_id"]]].append(r)
    models, one_step, recursive = {}, {}, {}
    for coin, items in by_coin.items():
        items.sort(key=lambda r: r[idx["date"]])
        train = [r for r in items if r[idx["split"]] == "train"]
        test = [r for r in items if r[idx["split"]] == "test"]
        if not train:
            continue
        x = np.array([[float(r[idx[f]]) for f in FEATURES] for r in train])
        y = np.array([r[idx["price_f1"]] for r in train])
        w = np.linalg.lstsq(x - x.mean(0), y - y.mean(), rcond=None)[0]
        b = y.mean() - x.mean(0) @ w
        models[coin] = (b, w)
        for r in items:
            one_step[(coin, r[idx["date"]])] = b + np.dot(w, [float(r[idx[f]]) for f in FEATURES])
        if test:
            state = [float(test[0][idx[f]]) for f in FEATURES[:8]]
            for r in test:
                flags = [float(r[idx[f]]) for f in FEATURES[8:]]
                pred = b + np.dot(w[:8], state) + np.dot(w[8:], flags)
                recursive[(coin, r[idx["date"]])] = (pred, r[idx["price_f1"]])
                state = [pred, *state[:7]]
    return models, one_step, recursive


@pytest.fixture(scope="module")
def expected(sf001):
    return brute_force(sf001)


def close(a, b, scale):
    return abs(a - b) <= 1e-6 * max(1.0, abs(scale))


def test_one_step_predictions(spark, sf001, expected):
    _, one_step, _ = expected
    got = {(r.coin_id, r.date): r.pred for r in reports.linear_predict(spark, sf001).collect()}
    assert got.keys() == one_step.keys()
    for key, value in one_step.items():
        assert close(got[key], value, value), key


def test_models_reproduce_training_fit(spark, sf001, expected):
    models, _, _ = expected
    got = {r.coin_id: r for r in reports.ols_fit_per_key(spark, sf001).collect()}
    assert got.keys() == models.keys()
    for coin, (intercept, weights) in models.items():
        assert got[coin].intercept == pytest.approx(intercept, rel=1e-6, abs=1e-6), coin
        assert got[coin].coefficients == pytest.approx(list(weights), rel=1e-6, abs=1e-6), coin


def test_recursive_forecast_and_actuals(spark, sf001, expected):
    _, _, recursive = expected
    got = {(r.coin_id, r.date): (r.pred, r.real)
           for r in reports.forecast_vs_actual(spark, sf001).collect()}
    assert got.keys() == recursive.keys()
    for key, (pred, real) in recursive.items():
        assert close(got[key][0], pred, real), key
        assert got[key][1] == real


def fit(rows):
    """Intercept and weights from ``(features, next price)`` pairs."""
    x, y = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    w = np.linalg.lstsq(x - x.mean(0), y - y.mean(), rcond=None)[0]
    return y.mean() - x.mean(0) @ w, w


def complete_rows(tables_dir: str) -> dict:
    """Per coin, ``(date, features, next price)`` in date order."""
    cols, rows = duckdb_rows(tables_dir, sql.MODEL_TRAINING_SET_SQL)
    by_coin = defaultdict(list)
    for row in rows:
        named = dict(zip(cols, row))
        by_coin[named["coin_id"]].append((named["date"], [float(named[f]) for f in FEATURES], named["price_f1"]))
    return {coin: sorted(rows) for coin, rows in by_coin.items()}


def test_backtest_retrains_at_every_month_end(spark, sf0001):
    expected = {}
    for coin, rows in complete_rows(sf0001).items():
        for year, month in sorted({(r[0].year, r[0].month) for r in rows}):
            cutoff = dt.date(year, month, 1) - dt.timedelta(days=1)
            train = [r[1:] for r in rows if r[0] <= cutoff]
            test = [r for r in rows if (r[0].year, r[0].month) == (year, month)]
            if len(train) < 12:
                continue
            b, w = fit(train)
            state, errors = test[0][1][:8], []
            for _, x, real in test:
                state = [b + np.dot(w, state + x[8:]), *state[:7]]
                errors.append(abs(state[0] - real))
            unchanged = np.mean([abs(test[0][1][0] - r[2]) for r in test])
            expected[coin, cutoff] = (len(train), len(test), np.mean(errors), unchanged)
    got = {(r.coin_id, r.cutoff): tuple(r)[2:] for r in reports.forecast_backtest(spark, sf0001).collect()}
    assert expected and got.keys() == expected.keys()
    for key, row in expected.items():
        assert got[key] == pytest.approx(row, rel=1e-5, abs=1e-9), key


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_coming_month_starts_from_the_latest_eight_prices(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    _, holidays = duckdb_rows(tables_dir, "SELECT country, date FROM holiday_calendar")
    _, panel = duckdb_rows(tables_dir, "SELECT DISTINCT coin_id, date, price FROM coin_raw ORDER BY date")
    history = defaultdict(list)
    for coin, day, price in panel:
        history[coin].append((day, None if price is None or np.isnan(price) else price))
    expected = {}
    for coin, rows in complete_rows(tables_dir).items():
        if len(rows) < 12:
            continue
        b, w = fit([r[1:] for r in rows])
        past = history[coin]
        end = max(i for i in range(7, len(past)) if None not in [p for _, p in past[i - 7:i + 1]])
        state, day = [p for _, p in past[end - 7:end + 1]][::-1], past[end][0]
        for _ in range(30):
            flags = [calendar.weekday(day.year, day.month, day.day) >= 5, ("US", day) in holidays, ("CN", day) in holidays]
            state = [b + np.dot(w, state + [float(f) for f in flags]), *state[:7]]
            day += dt.timedelta(days=1)
            expected[coin, day] = state[0]
    got = {(r.coin_id, r.date): r.pred for r in reports.coming_month_forecast(spark, tables_dir).collect()}
    assert expected and got.keys() == expected.keys()
    for key, pred in expected.items():
        assert close(got[key], pred, pred), key
