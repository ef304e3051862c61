"""Per-series window operators over the daily panel.

All offsets and frames count rows in date order, not calendar days: after a
missing day, "yesterday" is the last stored day.  Each operator adds columns
with one ``Window.partitionBy(key).orderBy(time)`` spec, so Spark plans one
exchange on the key, one sort and fused window steps, whatever the number of
lags.  A series holds one row per day, so a window partition is bounded by
the length of the calendar, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotebook.functions.labels import price_label
from quotebook.operators.common import clean_price, series_window


def filter_date_range(panel: DataFrame, start: str, end: str, time: str = "date") -> DataFrame:
    """Rows with ``start <= date <= end``; the bounds reach the Parquet scan."""
    return panel.where(F.col(time).between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def filter_by_key(panel: DataFrame, value: str, key: str = "coin_id") -> DataFrame:
    """One series, matched exactly."""
    return panel.where(F.col(key) == F.lit(value))


def filter_key_month(panel: DataFrame, value: str, day: str, key: str = "coin_id",
                     time: str = "date") -> DataFrame:
    """One series within the calendar month of ``day`` (half-open month bounds)."""
    lo = F.trunc(F.lit(day).cast("date"), "month")
    return filter_by_key(panel, value, key).where((F.col(time) >= lo)
                                                  & (F.col(time) < F.add_months(lo, 1)))


def distinct_keys(panel: DataFrame, key: str = "coin_id") -> DataFrame:
    """The series present."""
    return panel.select(key).distinct()


def sort_series(panel: DataFrame, *cols: str) -> DataFrame:
    """Ascending order by ``cols`` with NULLs last; for final output only."""
    return panel.orderBy(*[F.asc_nulls_last(c) for c in cols])


def recency_rank(panel: DataFrame, key: str = "coin_id", time: str = "date") -> DataFrame:
    """Add ``rank``: 1 for each series' newest row, counting back.

    This costs a second sort of the panel; to pick only the newest row, use
    :func:`latest_row`, a partial aggregate.
    """
    newest_first = Window.partitionBy(key).orderBy(F.col(time).desc())
    return panel.withColumn("rank", F.row_number().over(newest_first))


def align_on_key_date(panel: DataFrame, other: DataFrame, key: str = "coin_id",
                      time: str = "date") -> DataFrame:
    """Inner 1:1 join of two panels on series and day."""
    return panel.join(other, [key, time], "inner")


def with_neighbours(df: DataFrame, price: str = "price", key: str = "coin_id",
                    time: str = "date", prev: str = "prev_price",
                    nxt: str = "next_price") -> DataFrame:
    """Add the previous and next row's price (NULL at the edges)."""
    w = series_window(key, time)
    return df.select("*", F.lag(price).over(w).alias(prev), F.lead(price).over(w).alias(nxt))


def lag_columns(value: str, n: int, prefix: str, key: str = "coin_id",
                time: str = "date") -> list[Column]:
    """``prefix1..prefixN``: the value 1..n rows earlier."""
    w = series_window(key, time)
    return [F.lag(value, i).over(w).alias(f"{prefix}{i}") for i in range(1, n + 1)]


def with_lags(df: DataFrame, value: str = "price", n: int = 7, prefix: str = "price_d",
              key: str = "coin_id", time: str = "date") -> DataFrame:
    """Add the ``n`` previous values of ``value``."""
    return df.select("*", *lag_columns(value, n, prefix, key, time))


def next_value(value: str = "price", key: str = "coin_id", time: str = "date") -> Column:
    """The value one row later, the regression target."""
    return F.lead(value).over(series_window(key, time))


def rolling_stats(price: str = "price", rows: int = 7, key: str = "coin_id",
                  time: str = "date") -> tuple[Column, Column]:
    """Mean and sample variance of this row and the ``rows - 1`` before it.

    Both are NULL unless all ``rows`` prices of the frame exist and are
    non-null.  They are written out from the lagged prices, oldest first,
    as the two-pass formulas (mean, then squared deviations over
    ``rows - 1``): a fixed order of floating-point operations, and no
    sliding-frame aggregate, since the lags come from the same window step
    as the other lag columns.
    """
    w = series_window(key, time)
    values = [F.lag(price, k).over(w) for k in range(rows - 1, 0, -1)] + [F.col(price)]
    full = values[0].isNotNull()
    for value in values[1:]:
        full = full & value.isNotNull()
    total = values[0]
    for value in values[1:]:
        total = total + value
    mean = total / F.lit(float(rows))
    squares = None
    for value in values:
        term = (value - mean) * (value - mean)
        squares = term if squares is None else squares + term
    return F.when(full, mean), F.when(full, squares / F.lit(float(rows - 1)))


def two_step_ratio(price: str = "price", price_d2: str = "price_d2") -> Column:
    """Price divided by the price two rows earlier; NULL for a NULL or zero divisor."""
    return F.try_divide(F.col(price), F.col(price_d2))


def daily_changes(panel: DataFrame, key: str = "coin_id", time: str = "date",
                  price: str = "price") -> DataFrame:
    """Every row with previous and next prices, change and fractional change."""
    out = with_neighbours(panel.select(key, time, price), price, key, time)
    change = F.col(price) - F.col("prev_price")
    return out.select(
        key, time, price, "prev_price", "next_price",
        change.alias("change"),
        F.try_divide(change, F.col("prev_price")).alias("pct_change"),
    )


def gap_runs(panel: DataFrame, key: str = "coin_id", time: str = "date") -> DataFrame:
    """One row per run of missing days between two stored days of a series."""
    w = series_window(key, time)
    nxt = F.lead(time).over(w)
    steps = panel.select(key, F.col(time).alias("d"), nxt.alias("d_next"))
    gaps = steps.where(F.datediff("d_next", "d") > 1)
    return gaps.select(
        key,
        F.date_add("d", 1).alias("gap_start"),
        F.date_sub("d_next", 1).alias("gap_end"),
        (F.datediff("d_next", "d") - 1).cast("int").alias("gap_days"),
    )


def coverage(panel: DataFrame, key: str = "coin_id", time: str = "date") -> DataFrame:
    """First and last day, stored day count and missing days in between, per series."""
    agg = panel.groupBy(key).agg(
        F.min(time).alias("first_date"),
        F.max(time).alias("last_date"),
        F.count(F.lit(1)).alias("n_days"),
    )
    span = (F.datediff("last_date", "first_date") + 1).cast("long")
    return agg.select(key, "first_date", "last_date", "n_days",
                      (span - F.col("n_days")).alias("missing_days"))


def latest_row(panel: DataFrame, value: str = "price", key: str = "coin_id",
               time: str = "date") -> DataFrame:
    """Each series' newest day and its value, NULL kept (never an older value).

    ``max_by`` on a number is a hash aggregate: one pass, no sort, and a hot key is
    combined map-side before the shuffle.
    """
    return panel.groupBy(key).agg(F.max(time).alias(time), F.max_by(value, time).alias(value))


def trailing_days(panel: DataFrame, as_of: str | None, days: int = 30,
                  time: str = "date") -> DataFrame:
    """Rows dated strictly after ``as_of - days``, with no upper bound.

    ``as_of=None`` anchors on the current day.
    """
    anchor = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    return panel.where(F.col(time) > F.date_sub(anchor, days))


def recent_price_series(panel: DataFrame, as_of: str | None, days: int = 30) -> DataFrame:
    """Each coin's trailing prices with a display label, ordered by day then coin."""
    rows = clean_price(trailing_days(panel.select("date", "coin_id", "price"), as_of, days))
    return (rows.select("date", "coin_id", "price", price_label("price").alias("label"))
                .orderBy(F.asc_nulls_last("date"), F.asc_nulls_last("coin_id")))
