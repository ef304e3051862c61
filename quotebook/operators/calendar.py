"""Holiday calendars joined onto the daily panel.

A calendar is a ``(country, date)`` table, the caller's input.  Flag columns
map to country codes (``us_holiday`` from ``US`` and ``cn_holiday`` from
``CN`` by default); mapping two columns to the same code gives equal flags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotebook.functions.dates import calendar_parts
from quotebook.operators.common import join_small

DEFAULT_FLAGS = {"us_holiday": "US", "cn_holiday": "CN"}


def clean_calendar(calendar: DataFrame) -> DataFrame:
    """One row per (country, date) with its distinct non-null names, sorted."""
    return calendar.groupBy("country", "date").agg(
        F.array_sort(F.collect_set("holiday_name")).alias("holiday_names"))


def holiday_table(calendar: DataFrame, flags: dict[str, str] | None = None) -> DataFrame:
    """One row per date that is a holiday in any mapped country, a 0/1 column per flag.

    Its size is bounded by the calendar's days, whatever the number of coins.
    """
    flags = flags or DEFAULT_FLAGS
    countries = sorted(set(flags.values()))
    rows = calendar.where(F.col("country").isin(countries)).select("country", "date")
    return rows.groupBy("date").agg(*[
        F.max((F.col("country") == code).cast("int")).alias(name)
        for name, code in flags.items()])


def with_holiday_flags(panel: DataFrame, calendar: DataFrame,
                       flags: dict[str, str] | None = None, time: str = "date") -> DataFrame:
    """Add the 0/1 holiday flags of each row's day.

    The reduced calendar is broadcast after its size is counted, so the panel
    is never shuffled for it.
    """
    flags = flags or DEFAULT_FLAGS
    days = holiday_table(calendar, flags).withColumnRenamed("date", time)
    joined = join_small(panel, days, time, "left")
    return joined.select(*panel.columns,
                         *[F.coalesce(F.col(name), F.lit(0)).alias(name) for name in flags])


def holiday_flags(panel: DataFrame, calendar: DataFrame,
                  flags: dict[str, str] | None = None, time: str = "date") -> DataFrame:
    """One row per distinct day of the panel with its holiday flags."""
    days = panel.select(time).distinct()
    return with_holiday_flags(days, calendar, flags, time)


def calendar_features(panel: DataFrame, time: str = "date") -> DataFrame:
    """One row per distinct day: month, day of month, weekday (Monday 0), weekend flag."""
    return panel.select(time).distinct().select(time, *calendar_parts(time))
