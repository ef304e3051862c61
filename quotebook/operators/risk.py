"""Risk tiers from each coin's worst two-step price ratio.

The ratio divides a price by the price two rows earlier (despite its
historical column name ``price_diff``).  The lowest ratio over the whole
history decides the tier; thresholds are inclusive.  A coin without any
ratio falls through both tests and is ``Low Risk``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotebook.operators.common import clean_price, series_window

HIGH_RISK, MEDIUM_RISK, LOW_RISK = "High Risk", "Medium Risk", "Low Risk"


def risk_label(worst_ratio: Column, high: float = 0.5, medium: float = 0.8) -> Column:
    """``High Risk`` at or below ``high``, ``Medium Risk`` at or below ``medium``, else ``Low Risk``."""
    return (F.when(worst_ratio <= high, F.lit(HIGH_RISK))
             .when(worst_ratio <= medium, F.lit(MEDIUM_RISK))
             .otherwise(F.lit(LOW_RISK)))


def two_step_ratios(panel: DataFrame, key: str = "coin_id", time: str = "date",
                    price: str = "price") -> DataFrame:
    """Every row with ``price_d2`` and ``price_diff = price / price_d2``."""
    w = series_window(key, time)
    rows = clean_price(panel.select(key, time, price), price)
    d2 = F.lag(price, 2).over(w)
    return rows.select(key, time, price, d2.alias("price_d2"),
                       F.try_divide(F.col(price), d2).alias("price_diff"))


def risk_level(panel: DataFrame, high: float = 0.5, medium: float = 0.8,
               key: str = "coin_id", time: str = "date", price: str = "price") -> DataFrame:
    """One row per coin with its risk tier.

    The group-by reuses the window's hash partitioning on ``key``: one
    exchange for the whole operator.
    """
    ratios = two_step_ratios(panel, key, time, price)
    return (ratios.groupBy(key).agg(F.min("price_diff").alias("_worst"))
                  .select(key, risk_label(F.col("_worst"), high, medium).alias("risk_level")))


def max_drawdown(panel: DataFrame, key: str = "coin_id", time: str = "date",
                 price: str = "price") -> DataFrame:
    """Per coin, the deepest fall from a running peak over the whole history.

    ``max_drawdown`` is the least ``price / peak - 1`` (0 or negative), where
    ``peak`` is the highest price up to that row; ``trough_date`` is the
    earliest day reaching it and ``peak_price`` the peak it fell from.  Rows
    without a price, or with a zero peak, have no drawdown; a coin with none
    gets NULLs.  The running peak is one window per coin (bounded by its
    days); the pick is a partial ``min`` over ``(drawdown, date, peak)``.
    """
    running = series_window(key, time).rowsBetween(Window.unboundedPreceding, 0)
    rows = clean_price(panel.select(key, time, price), price) \
        .withColumn("_peak", F.max(price).over(running))
    drawdown = F.try_divide(F.col(price), F.col("_peak")) - 1
    pick = F.when(drawdown.isNotNull(), F.struct(drawdown.alias("d"), F.col(time).alias("t"),
                                                 F.col("_peak").alias("p")))
    return (rows.groupBy(key).agg(F.min(pick).alias("_w"))
                .select(key, F.col("_w.d").alias("max_drawdown"),
                        F.col("_w.t").alias("trough_date"), F.col("_w.p").alias("peak_price")))
