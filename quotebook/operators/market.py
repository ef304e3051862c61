"""Totals of the whole market, day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotebook.functions.json_fields import MARKET_CAP, VOLUME, market_data, measure


def market_overview(raw: DataFrame, currency: str = "usd") -> DataFrame:
    """Per calendar day: coins, market cap, traded volume, and the leading coin with its share.

    A coin keeps its latest market cap until the next one, up to its last stored
    day, so gaps in its history don't shrink the market.  Volumes count on their own
    day only.  Days without rows are included.  The work per coin is bounded by the
    calendar, and the days are summed with map-side combining.
    """
    parsed = market_data(F.col("response"), currency)
    rows = raw.select("coin_id", "date", measure(parsed, MARKET_CAP, currency).alias("cap"),
                      measure(parsed, VOLUME, currency).alias("volume"))
    later = Window.partitionBy("coin_id").orderBy(F.desc("date"))
    next_cap = F.last(F.when(F.col("cap").isNotNull(), F.col("date")), ignorenulls=True).over(
        later.rowsBetween(Window.unboundedPreceding, -1))
    held = rows.select("*", next_cap.alias("next_cap"), F.first("date").over(later).alias("last_day"))
    until = F.when(F.col("cap").isNull(), F.col("date")).otherwise(F.coalesce(F.date_sub("next_cap", 1), F.col("last_day")))
    daily = held.select("coin_id", "cap", "volume", F.col("date").alias("stored"),
                        F.explode(F.sequence("date", until)).alias("date"))
    # The smallest negated cap is the highest cap; ties go to the smallest coin.
    leader = F.min(F.when(F.col("cap").isNotNull(), F.struct((-F.col("cap")).alias("rank"), "coin_id")))
    totals = daily.groupBy("date").agg(
        F.count("cap").alias("n_coins"), F.sum("cap").alias("total_market_cap"),
        F.sum(F.when(F.col("date") == F.col("stored"), F.col("volume"))).alias("total_volume"),
        leader.getField("coin_id").alias("top_coin_id"), F.max("cap").alias("top_cap"))
    days = (raw.agg(F.min("date").alias("first"), F.max("date").alias("last")).where("first is not null")
            .select(F.explode(F.sequence("first", "last")).alias("date")))
    share = F.when(F.col("total_market_cap") != 0, F.col("top_cap") / F.col("total_market_cap"))
    return days.join(totals, "date", "left").select(
        "date", F.coalesce("n_coins", F.lit(0)).cast("long").alias("n_coins"), "total_market_cap", "total_volume",
        "top_coin_id", share.alias("top_share"))
