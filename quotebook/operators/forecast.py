"""Per-coin linear models and recursive multi-step forecasts.

The model predicts the next row's price from today's price, the seven
previous prices and the weekend and holiday flags of today.  One model is
fit per coin on rows up to the cutoff day; the test rows after it are then
forecast recursively, each prediction becoming the newest lag of the next
step, so no real price after the first test row is used.

``groupBy("coin_id").applyInPandas`` hands each coin's model rows (at most one
per calendar day) to NumPy, which fits and forecasts in one go.  The rows are
already partitioned by coin for their lags, so this shuffles nothing more.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotebook.functions.dates import weekend_flag
from quotebook.operators.calendar import DEFAULT_FLAGS, with_holiday_flags
from quotebook.operators.common import clean_price, series_window
from quotebook.operators.series import lag_columns

LAG_COLUMNS = [f"price_d{i}" for i in range(1, 8)]
PRICES = ["price", *LAG_COLUMNS]
FEATURES = [*PRICES, "weekend", "us_holiday", "cn_holiday"]
TRAINING_COLUMNS = ["date", "coin_id", "price", "price_f1", *LAG_COLUMNS,
                    "weekend", "us_holiday", "cn_holiday"]
MODEL_SCHEMA = "coin_id string, intercept double, coefficients array<double>"
FORECAST_SCHEMA = "coin_id string, date date, pred double, real double"
BACKTEST_SCHEMA = ("coin_id string, cutoff date, n_train long, n_test long, "
                   "model_error double, unchanged_error double")
N_WEIGHTS = 1 + len(FEATURES)  # the intercept included
DEFAULT_CUTOFF = "2021-12-31"


def complete_cases(rows: DataFrame, columns: list[str] = TRAINING_COLUMNS) -> DataFrame:
    """Keep ``columns``, then drop every row with a NULL among them."""
    return rows.select(*columns).dropna()


def time_split(rows: DataFrame, cutoff: str = DEFAULT_CUTOFF, time: str = "date") -> DataFrame:
    """Add ``split``: ``train`` up to and including the cutoff day, ``test`` after it."""
    return rows.withColumn("split", F.when(F.col(time) <= F.lit(cutoff).cast("date"), "train")
                                    .otherwise("test"))


def model_rows(panel: DataFrame, calendar: DataFrame, flags: dict[str, str] | None = None) -> DataFrame:
    """Every stored row with its lags, next price and calendar flags, incomplete rows included."""
    rows = clean_price(panel.select("coin_id", "date", "price"))
    w = series_window()
    wide = rows.select("coin_id", "date", "price",
                       F.lead("price").over(w).alias("price_f1"),
                       *lag_columns("price", 7, "price_d"),
                       weekend_flag("date").alias("weekend"))
    return with_holiday_flags(wide, calendar, flags or DEFAULT_FLAGS)


def model_training_set(panel: DataFrame, calendar: DataFrame, cutoff: str = DEFAULT_CUTOFF,
                       flags: dict[str, str] | None = None) -> DataFrame:
    """Complete model rows of every coin, labelled ``train`` up to the cutoff, else ``test``.

    Lags are taken before incomplete rows are dropped, so each coin loses at
    least its first seven rows and its last.
    """
    return time_split(complete_cases(model_rows(panel, calendar, flags)), cutoff)


def _model_functions() -> tuple[Callable, Callable]:
    """``fit`` and ``forecast`` for one coin's rows, made here so that they ship to workers by value."""
    prices, features = list(PRICES), list(FEATURES)
    flags = features[len(prices):]

    def fit(rows: pd.DataFrame) -> tuple[float, np.ndarray]:
        """Intercept and weights of the least-squares model, minimum-norm on centred data.

        Centring makes the intercept exact; ``lstsq`` shares weight between equal
        columns.  Constant columns get no weight: taking off the first row makes
        them exact zeros, where their mean alone could leave rounding errors.
        """
        x = rows[features].to_numpy(dtype=np.float64)
        y = rows["price_f1"].to_numpy(dtype=np.float64)
        change = x - x[0]
        weights = np.linalg.lstsq(change - change.mean(axis=0), y - y.mean(), rcond=None)[0]
        return float(y.mean() - (x[0] + change.mean(axis=0)) @ weights), weights

    def forecast(rows: pd.DataFrame, intercept: float, weights: np.ndarray) -> np.ndarray:
        """One prediction per row in order; only the first row's prices are used, then the predictions."""
        state = rows[prices].iloc[0].to_numpy(dtype=np.float64)
        known = intercept + rows[flags].to_numpy(dtype=np.float64) @ weights[len(prices):]
        predictions = np.empty(len(rows))
        for i, term in enumerate(known):
            predictions[i] = term + state @ weights[:len(prices)]
            state = np.append(predictions[i], state[:-1])
        return predictions

    return fit, forecast


def fit_per_coin(training: DataFrame) -> DataFrame:
    """One model per coin with at least one ``train`` row."""
    fit, _ = _model_functions()

    def fit_group(rows: pd.DataFrame) -> pd.DataFrame:
        intercept, weights = fit(rows)
        return pd.DataFrame({"coin_id": [rows["coin_id"].iloc[0]], "intercept": [intercept],
                             "coefficients": [weights.tolist()]})

    train = training.where(F.col("split") == "train").select("coin_id", "price_f1", *FEATURES)
    return train.groupBy("coin_id").applyInPandas(fit_group, MODEL_SCHEMA)


def linear_predict(training: DataFrame) -> DataFrame:
    """One-step-ahead prediction of every complete row from its own real lags."""
    fit, _ = _model_functions()
    features = list(FEATURES)

    def predict_group(rows: pd.DataFrame) -> pd.DataFrame:
        train = rows[rows["split"] == "train"]
        if train.empty:
            rows = train
            predictions = np.empty(0)
        else:
            intercept, weights = fit(train)
            predictions = intercept + rows[features].to_numpy(dtype=np.float64) @ weights
        return rows[["coin_id", "date", "split"]].assign(pred=predictions)

    return training.groupBy("coin_id").applyInPandas(
        predict_group, "coin_id string, date date, split string, pred double")


def forecast_vs_actual(training: DataFrame, min_train: int = 1) -> DataFrame:
    """Forecast each coin's test rows in date order, feeding predictions back as lags.

    Returns each prediction (``pred``) beside the real next price of its row
    (``real``).  Coins with fewer than ``min_train`` train rows give no rows.
    """
    fit, forecast = _model_functions()

    def forecast_group(rows: pd.DataFrame) -> pd.DataFrame:
        train, test = rows[rows["split"] == "train"], rows[rows["split"] == "test"].sort_values("date")
        if len(train) < min_train or test.empty:
            test = test.iloc[:0]
            predictions = np.empty(0)
        else:
            predictions = forecast(test, *fit(train))
        return pd.DataFrame({"coin_id": test["coin_id"], "date": test["date"], "pred": predictions,
                             "real": test["price_f1"]})

    return training.groupBy("coin_id").applyInPandas(forecast_group, FORECAST_SCHEMA)


def recursive_forecast(training: DataFrame) -> DataFrame:
    """The predictions of :func:`forecast_vs_actual` alone."""
    return forecast_vs_actual(training).drop("real")


def coming_days(panel: DataFrame, calendar: DataFrame, days: int = 30,
                flags: dict[str, str] | None = None) -> DataFrame:
    """Forecast each coin's price for the ``days`` days after its latest row with eight known prices.

    The model is fit on all complete rows.  The days ahead get their calendar
    flags and are forecast like test rows: each row predicts the day after it.
    Coins with fewer complete rows than the model has weights give no rows.
    """
    rows = model_rows(panel, calendar, flags)
    latest = (rows.dropna(subset=PRICES).groupBy("coin_id")
                  .agg(F.max("date").alias("last_day"), *[F.max_by(c, "date").alias(c) for c in PRICES]))
    ahead = latest.select(
        "coin_id", F.explode(F.sequence("last_day", F.date_add("last_day", days - 1))).alias("date"),
        *PRICES, F.lit(None).cast("double").alias("price_f1")).withColumn("weekend", weekend_flag("date"))
    ahead = with_holiday_flags(ahead, calendar, flags or DEFAULT_FLAGS).withColumn("split", F.lit("test"))
    train = complete_cases(rows).withColumn("split", F.lit("train"))
    forecast = forecast_vs_actual(train.unionByName(ahead), min_train=N_WEIGHTS)
    return forecast.select("coin_id", F.date_add("date", 1).alias("date"), "pred")


def backtest(training: DataFrame) -> DataFrame:
    """Per coin and month-end: mean absolute error of the next month's forecast by a model of all rows so far.

    ``unchanged_error`` is that of predicting the month's first price throughout.
    Months without rows, or with fewer rows before them than the model has
    weights, give no row.  A coin's models are all fit in its one task: their
    number and rows are bounded by the calendar.
    """
    fit, forecast = _model_functions()
    min_train = N_WEIGHTS

    def backtest_group(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("date")
        results, n_train = [], 0
        for cutoff, test in rows.groupby("cutoff"):
            if n_train >= min_train:
                real = test["price_f1"].to_numpy()
                predictions = forecast(test, *fit(rows.iloc[:n_train]))
                results.append((test["coin_id"].iloc[0], cutoff, n_train, len(test),
                                np.abs(predictions - real).mean(), np.abs(test["price"].iloc[0] - real).mean()))
            n_train += len(test)
        return pd.DataFrame(results, columns=["coin_id", "cutoff", "n_train", "n_test", "model_error", "unchanged_error"])

    month_before = F.last_day(F.add_months("date", -1)).alias("cutoff")
    rows = training.select("coin_id", "date", month_before, "price_f1", *FEATURES)
    return rows.groupBy("coin_id").applyInPandas(backtest_group, BACKTEST_SCHEMA)


def latest_models(panel: DataFrame, calendar: DataFrame, flags: dict[str, str] | None = None) -> DataFrame:
    """Each coin's model, fit on all its complete rows, and the price it expects one row after the latest.

    The forecast starts from the latest row with eight known prices, whose ``date`` and
    ``price`` are given.  Coins with fewer complete rows than weights have no model.
    """
    fit, _ = _model_functions()
    features, least = list(FEATURES), N_WEIGHTS

    def model(rows: pd.DataFrame) -> pd.DataFrame:
        last, train = rows.loc[[rows["date"].idxmax()]], rows.dropna(subset=["price_f1"])
        found = last[["coin_id", "date", "price"]].assign(n_rows=len(train))
        if len(train) < least:
            return found.assign(pred=np.nan, intercept=np.nan, coefficients=None).iloc[:0]
        intercept, weights = fit(train)
        return found.assign(pred=intercept + last[features].to_numpy(dtype=np.float64) @ weights, intercept=intercept,
                            coefficients=[weights.tolist()])

    rows = model_rows(panel, calendar, flags).dropna(subset=FEATURES)
    return rows.select("coin_id", "date", "price_f1", *FEATURES).groupBy("coin_id").applyInPandas(
        model, "coin_id string, date date, price double, n_rows long, pred double, intercept double, coefficients array<double>")
