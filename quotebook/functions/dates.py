"""Date texts, month buckets and calendar parts as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A request date: 4-digit year, 1-2 digit month and day, '-' separated.
DATE_TEXT_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"


def is_given(text: Column) -> Column:
    """True when a text value is present: non-null and not empty."""
    return text.isNotNull() & (text != F.lit(""))


def strict_date(text: Column) -> Column:
    """Parse ``yyyy-M-d`` text into a date, NULL unless it names a real day.

    Unpadded parts are accepted ('2021-3-7'); spaces, other separators, other
    orders and impossible days ('2021-02-30') give NULL.  Nothing here can
    raise under ANSI mode: parts are cast only after the pattern matched, and
    the day is added to a valid month start rather than built directly.
    """
    matched = text.rlike(DATE_TEXT_PATTERN)

    def part(i: int) -> Column:
        return F.when(matched, F.regexp_extract(text, DATE_TEXT_PATTERN, i).cast("int"))

    year, month, day = part(1), part(2), part(3)
    month_ok = (year >= 1) & month.between(1, 12)
    first = F.when(month_ok, F.make_date(year, month, F.lit(1)))
    day_ok = month_ok & day.between(F.lit(1), F.dayofmonth(F.last_day(first)))
    return F.when(day_ok, F.date_add(first, day - 1))


def month_start(date: Column | str) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(F.col(date) if isinstance(date, str) else date, "month")


def month_bounds(date: Column | str) -> tuple[Column, Column]:
    """First day of the date's month and of the next month (half-open bounds)."""
    lo = month_start(date)
    return lo, F.add_months(lo, 1)


def month_label(date: Column | str) -> Column:
    """The month's first day as text ``yyyy-MM-01``."""
    return F.date_format(F.col(date) if isinstance(date, str) else date, "yyyy-MM-01")


def day_month_year(date: Column | str) -> Column:
    """The day printed as ``dd-MM-yyyy``, the vendor's history format."""
    return F.date_format(F.col(date) if isinstance(date, str) else date, "dd-MM-yyyy")


def weekday_monday0(date: Column | str) -> Column:
    """Weekday with Monday = 0 through Sunday = 6."""
    return F.weekday(F.col(date) if isinstance(date, str) else date)


def weekend_flag(date: Column | str) -> Column:
    """1 on Saturday and Sunday, else 0."""
    return weekday_monday0(date).isin(5, 6).cast("int")


def calendar_parts(date: str = "date") -> list[Column]:
    """Month, day of month, weekday (Monday 0) and weekend flag columns."""
    d = F.col(date)
    return [
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        weekday_monday0(d).alias("day_of_week"),
        weekend_flag(d).alias("weekend"),
    ]
