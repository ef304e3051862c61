"""Rebounds after runs of falling prices, and the per-coin rebound report.

The date range is applied before the windows, so the first in-range day is
never a drop.  A drop is a price strictly below the previous row's (a tie or
a NULL is not); a rebound row closes ``streak`` drops in a row (counting this
row) and is followed by a strictly higher price.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotebook.functions.json_fields import MARKET_CAP, market_data, measure
from quotebook.operators.common import clean_price, series_window
from quotebook.operators.series import filter_date_range


def price_drop_flag(price: Column, previous: Column) -> Column:
    """1 when the price is strictly below the previous one; 0 for a tie, a rise or a NULL."""
    return F.when(price < previous, 1).otherwise(0)


def rebound_rows(panel: DataFrame, start: str, end: str, streak: int = 3,
                 key: str = "coin_id", time: str = "date", price: str = "price",
                 extra: list[str] | None = None) -> DataFrame:
    """In-range rows with ``drop``, ``drops3``, ``next_price`` and ``rebound`` columns.

    Two window layers over one partitioning: neighbours first, then the
    trailing drop count.  Spark plans them behind a single exchange and sort.
    """
    in_range = filter_date_range(panel, start, end, time)
    rows = clean_price(in_range.select(key, time, price, *(extra or [])), price)
    w = series_window(key, time)
    step = rows.select(
        "*",
        price_drop_flag(F.col(price), F.lag(price).over(w)).alias("drop"),
        F.lead(price).over(w).alias("next_price"),
    )
    run = step.withColumn("drops3", F.sum("drop").over(w.rowsBetween(-(streak - 1), 0)))
    rebound = (F.col("drops3") == streak) & (F.col("next_price") > F.col(price))
    return run.withColumn("rebound", rebound)


def rebound_events(panel: DataFrame, start: str, end: str, streak: int = 3,
                   key: str = "coin_id", time: str = "date", price: str = "price") -> DataFrame:
    """One row per rebound: its price, the next price, and the rise."""
    rows = rebound_rows(panel, start, end, streak, key, time, price).where("rebound")
    rise = F.col("next_price") - F.col(price)
    return rows.select(
        key, time, price, "next_price",
        rise.alias("nominal_increase"),
        F.try_divide(rise, F.col(price)).alias("fraction_increase"),
    )


def rebound_report(panel: DataFrame, start: str, end: str, streak: int = 3,
                   currency: str = "usd", key: str = "coin_id", time: str = "date",
                   price: str = "price", response: str = "response") -> DataFrame:
    """Per coin with an in-range row: mean rise after a run of drops, and latest market cap.

    The market cap is read from the document in the scan stage, so only a
    double crosses the shuffle.  The aggregate reuses the window's
    partitioning on ``key``; the latest row is picked by ``max_by`` on the
    date, which keeps a NULL cap on that day rather than an older value.
    """
    cap = measure(market_data(F.col(response), currency), MARKET_CAP, currency)
    rows = rebound_rows(panel.select(key, time, price, cap.alias("market_cap")),
                        start, end, streak, key, time, price, extra=["market_cap"])
    rise = F.col("next_price") - F.col(price)
    return rows.groupBy(key).agg(
        F.avg(F.when(F.col("rebound"), rise)).alias("avg_nominal_increase"),
        F.avg(F.when(F.col("rebound"), F.try_divide(rise, F.col(price))))
         .alias("avg_percentage_increase"),
        F.max_by("market_cap", time).alias("current_market_cap"),
    )
