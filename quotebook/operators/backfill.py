"""Backfill requests: validation, the day spine, request plans and progress.

A request names a coin and either one day or an inclusive range of days.
A value counts as given when it is non-null and non-empty; date texts must be
``yyyy-M-d`` naming a real day.  A given single date wins over the range,
even a bad range.  Each request lands either in the spine (one row per day)
or in the rejects, with the first reason that applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotebook.functions.dates import day_month_year, is_given, strict_date
from quotebook.operators.landing import KEYS, valid_rows, with_price

NO_COIN, BAD_DATE, HALF_RANGE = "no_coin", "bad_date", "half_range"
NO_DATES, BAD_RANGE, REVERSED_RANGE = "no_dates", "bad_range", "reversed_range"

DEFAULT_HISTORY_BASE = "https://vendor.example.test/coins"


def _parsed(requests: DataFrame) -> DataFrame:
    return requests.select(
        "request_id", "coin_id",
        is_given(F.col("coin_id")).alias("_coin"),
        is_given(F.col("date")).alias("_has_day"),
        is_given(F.col("start_date")).alias("_has_start"),
        is_given(F.col("end_date")).alias("_has_end"),
        strict_date(F.col("date")).alias("_day"),
        strict_date(F.col("start_date")).alias("_start"),
        strict_date(F.col("end_date")).alias("_end"),
    )


def _reason() -> Column:
    has_day, has_start, has_end = F.col("_has_day"), F.col("_has_start"), F.col("_has_end")
    return (F.when(~F.col("_coin"), F.lit(NO_COIN))
             .when(has_day & F.col("_day").isNull(), F.lit(BAD_DATE))
             .when(has_day, F.lit(None).cast("string"))
             .when(has_start != has_end, F.lit(HALF_RANGE))
             .when(~has_start & ~has_end, F.lit(NO_DATES))
             .when(F.col("_start").isNull() | F.col("_end").isNull(), F.lit(BAD_RANGE))
             .when(F.col("_start") > F.col("_end"), F.lit(REVERSED_RANGE)))


def classify_requests(requests: DataFrame) -> DataFrame:
    """Each request with ``reason`` (NULL when valid) and its first and last day."""
    parsed = _parsed(requests).withColumn("reason", _reason())
    return parsed.select(
        "request_id", "coin_id", "reason",
        F.coalesce("_day", "_start").alias("first_day"),
        F.coalesce("_day", "_end").alias("last_day"),
    )


def request_rejects(requests: DataFrame) -> DataFrame:
    """Every request that cannot be expanded, with the first reason that applies."""
    return (classify_requests(requests).where(F.col("reason").isNotNull())
            .select("request_id", "reason"))


def date_spine(requests: DataFrame) -> DataFrame:
    """One row per valid request and requested day, both range ends included.

    The expansion is a generator on each request row, so requests are spread
    over the scan's tasks; a range of n days yields n rows from its own task.
    Four-digit years bound one request at about 3.65 million days, and later
    steps (distinct pairs, joins) shuffle the rows by key.
    """
    valid = classify_requests(requests).where(F.col("reason").isNull())
    days = F.sequence("first_day", "last_day", F.expr("INTERVAL 1 DAY"))
    return valid.select("request_id", "coin_id", F.explode(days).alias("date"))


def history_request_plan(requests: DataFrame, base: str = DEFAULT_HISTORY_BASE) -> DataFrame:
    """The vendor history URL for every distinct requested coin and day."""
    pairs = date_spine(requests).select(*KEYS).distinct()
    url = F.concat(F.lit(base.rstrip("/") + "/"), F.col("coin_id"),
                   F.lit("/history?date="), day_month_year("date"))
    return pairs.select(*KEYS, url.alias("url"))


def done_keys(stored: DataFrame, landing: DataFrame, currency: str = "usd") -> DataFrame:
    """Distinct keys already stored or loadably landed."""
    landed = valid_rows(landing, currency).select(*KEYS)
    return stored.select(*KEYS).unionByName(landed).distinct()


def backfill_progress(requests: DataFrame, stored: DataFrame, landing: DataFrame,
                      currency: str = "usd") -> DataFrame:
    """Per valid request: days, days done, completeness and the first open day."""
    spine = date_spine(requests)
    done = done_keys(stored, landing, currency).withColumn("_done", F.lit(True))
    marked = spine.join(done, KEYS, "left")
    is_done = F.col("_done").isNotNull()
    agg = marked.groupBy("request_id", "coin_id").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.count_if(is_done).alias("n_done"),
        F.min(F.when(~is_done, F.col("date"))).alias("first_open_date"))
    return agg.select("request_id", "coin_id", "n_days", "n_done",
                      (F.col("n_done") == F.col("n_days")).alias("complete"),
                      "first_open_date")


def missing_snapshots(requests: DataFrame, stored: DataFrame, landing: DataFrame,
                      currency: str = "usd") -> DataFrame:
    """Requested keys neither stored nor loadably landed, with their fetch attempts."""
    pairs = date_spine(requests).select(*KEYS).distinct()
    known = landing.where(F.col("coin_id").isNotNull() & F.col("date").isNotNull())
    loadable = F.when(F.col("status") == 200, F.col("price"))
    landed = with_price(known, currency).groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n_attempts"), F.count(loadable).alias("n_loadable"))
    return (pairs.join(stored.select(*KEYS), KEYS, "left_anti").join(landed, KEYS, "left")
                 .where(F.coalesce("n_loadable", F.lit(0)) == 0)
                 .select(*KEYS, F.coalesce("n_attempts", F.lit(0)).alias("n_attempts")))
