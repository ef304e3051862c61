"""The model's feature table: the daily panel widened with lags, rolling statistics,
risk tier, volume and calendar flags.

Every window column, the whole-history risk tier included, uses the one
partitioning on ``coin_id``, so the panel is shuffled once.  The volume is
read from the document before that shuffle.  The holiday calendar is
broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotebook.functions.dates import calendar_parts
from quotebook.functions.json_fields import VOLUME, market_data, measure
from quotebook.operators.calendar import DEFAULT_FLAGS, with_holiday_flags
from quotebook.operators.common import clean_price, series_window
from quotebook.operators.risk import risk_label
from quotebook.operators.series import lag_columns, rolling_stats

FEATURE_COLUMNS = (
    ["coin_id", "date", "price", "response", "risk_level"]
    + [f"price_d{i}" for i in range(1, 8)]
    + ["price_diff", "r7_price_trend", "r7_price_variance", "price_f1", "volume"]
    + [f"volume_d{i}" for i in range(1, 8)]
    + ["month", "day", "day_of_week", "weekend", "us_holiday", "cn_holiday"]
)


def attach_risk_level(panel: DataFrame, levels: DataFrame, key: str = "coin_id") -> DataFrame:
    """N:1 inner join of each series' risk tier onto its rows (adaptive execution
    broadcasts the tier table when it is small)."""
    return panel.join(levels.select(key, "risk_level"), key, "inner")


def lag_features(panel: DataFrame, lags: int = 7, currency: str = "usd") -> DataFrame:
    """Previous prices and volumes and the next price of every row."""
    volume = measure(market_data(F.col("response"), currency), VOLUME, currency)
    rows = clean_price(panel.select("coin_id", "date", "price", volume.alias("volume")))
    w = series_window()
    return rows.select(
        "coin_id", "date",
        *lag_columns("price", lags, "price_d"),
        F.lead("price").over(w).alias("price_f1"),
        "volume",
        *lag_columns("volume", lags, "volume_d"),
    )


def rolling_price_stats(panel: DataFrame, rows: int = 7) -> DataFrame:
    """Seven-row rolling mean and sample variance of the price."""
    trend, variance = rolling_stats("price", rows)
    return clean_price(panel.select("coin_id", "date", "price")).select(
        "coin_id", "date", trend.alias("r7_price_trend"), variance.alias("r7_price_variance"))


def feature_table(panel: DataFrame, calendar: DataFrame, lags: int = 7, rows: int = 7,
                  high: float = 0.5, medium: float = 0.8, currency: str = "usd",
                  flags: dict[str, str] | None = None) -> DataFrame:
    """All 30 feature columns for every stored row.

    ``risk_level`` looks at the coin's whole history, future rows included, so
    it is a description of the coin, not a model input.
    """
    flags = flags or DEFAULT_FLAGS
    volume = measure(market_data(F.col("response"), currency), VOLUME, currency)
    base = clean_price(panel.select("coin_id", "date", "price", "response",
                                    volume.alias("volume")))
    w = series_window()
    trend, variance = rolling_stats("price", rows)
    wide = base.select(
        "*",
        *lag_columns("price", lags, "price_d"),
        F.lead("price").over(w).alias("price_f1"),
        trend.alias("r7_price_trend"),
        variance.alias("r7_price_variance"),
        *lag_columns("volume", lags, "volume_d"),
    ).withColumn("price_diff", F.try_divide(F.col("price"), F.col("price_d2")))
    wide = wide.withColumn("_worst", F.min("price_diff").over(Window.partitionBy("coin_id")))
    wide = wide.withColumn("risk_level", risk_label(F.col("_worst"), high, medium))
    wide = wide.select("*", *calendar_parts("date"))
    return with_holiday_flags(wide, calendar, flags).select(*FEATURE_COLUMNS)
