"""Declared schemas of the stored tables and of the vendor document.

Tables are always read with these schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

# One row per landed snapshot file.
SNAPSHOT_LANDING = T.StructType([
    T.StructField("coin_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("response", T.StringType()),
    T.StructField("arrival_seq", T.LongType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("landed_at", T.TimestampType()),
])

# The daily table: one row per (coin_id, date), first write wins.
COIN_RAW = T.StructType([
    T.StructField("coin_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("response", T.StringType()),
])

# Monthly extremes per coin; year_month is the first day of the month.
COIN_AGGREGATED = T.StructType([
    T.StructField("coin_id", T.StringType()),
    T.StructField("year_month", T.DateType()),
    T.StructField("max_price", T.DoubleType()),
    T.StructField("min_price", T.DoubleType()),
])

# Backfill requests as submitted; the date texts are validated downstream.
BACKFILL_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("coin_id", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

# Public holidays per two-letter country code.
HOLIDAY_CALENDAR = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("holiday_name", T.StringType()),
])

# A landed document as kept in the landing folder (the day is the partition).
LANDED_DOCUMENT = T.StructType([
    T.StructField("coin_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("response", T.StringType()),
    T.StructField("arrival_seq", T.LongType()),
])

# A fetched document before landing.
FETCHED_DOCUMENT = T.StructType([
    T.StructField("coin_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("response", T.StringType()),
])

# Rows the loader cannot use, with the first reason that applies.
LOAD_REJECTS = T.StructType([
    T.StructField("coin_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("arrival_seq", T.LongType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("reason", T.StringType()),
])

# A stored price that a later landing replaced, with the price that took its place.
RESTATEMENTS = T.StructType([
    T.StructField("coin_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("old_price", T.DoubleType()),
    T.StructField("old_response", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("arrival_seq", T.LongType()),
])

# A coin's price model, and the count and digest of the days it was made from.  Coins with too few
# days for a model have a row without one.
PRICE_MODELS = T.StructType([
    T.StructField("coin_id", T.StringType()),
    T.StructField("n_days", T.LongType()),
    T.StructField("content", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("pred", T.DoubleType()),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("coefficients", T.ArrayType(T.DoubleType())),
])


def market_document(currency: str) -> T.StructType:
    """The three measures of a vendor document in one currency.

    Other currencies are never parsed, so whatever stands there can't hide this
    one.  JSON integers become doubles; NaN or Infinity tokens arrive as
    non-finite doubles to be turned into NULL.
    """
    value = T.StructType([T.StructField(currency, T.DoubleType())])
    return T.StructType([T.StructField("market_data", T.StructType(
        [T.StructField(name, value) for name in ("current_price", "market_cap", "total_volume")]))])


TABLES = {
    "snapshot_landing": SNAPSHOT_LANDING,
    "coin_raw": COIN_RAW,
    "coin_aggregated": COIN_AGGREGATED,
    "backfill_requests": BACKFILL_REQUESTS,
    "holiday_calendar": HOLIDAY_CALENDAR,
}
