"""Monthly aggregates of the daily panel and upkeep of the monthly extremes table.

All of these are hash aggregates on ``(coin_id, month)`` with map-side partial
aggregation, so a coin with many rows is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotebook.functions.dates import month_label, month_start
from quotebook.operators.common import clean_price
from quotebook.operators.series import filter_date_range


def monthly_avg_price(panel: DataFrame, start: str, end: str, key: str = "coin_id",
                      time: str = "date", price: str = "price") -> DataFrame:
    """Mean non-null price per coin and month of the in-range rows, sorted.

    A month cut by the range averages only its in-range days.  ``year_month``
    is text (``yyyy-MM-01``).  The date bounds reach the Parquet scan.
    """
    rows = filter_date_range(clean_price(panel.select(key, time, price), price), start, end, time)
    return (rows.groupBy(key, month_label(F.col(time)).alias("year_month"))
                .agg(F.avg(price).alias("avg_price"))
                .orderBy(F.asc_nulls_last(key), F.asc_nulls_last("year_month")))


def monthly_min_max(panel: DataFrame, key: str = "coin_id", time: str = "date",
                    price: str = "price") -> DataFrame:
    """Highest and lowest price per coin and month, ignoring NULL and NaN."""
    rows = clean_price(panel.select(key, time, price), price)
    return (rows.groupBy(key, month_start(time).alias("year_month"))
                .agg(F.max(price).alias("max_price"), F.min(price).alias("min_price")))


def monthly_summary(panel: DataFrame, key: str = "coin_id", time: str = "date",
                    price: str = "price") -> DataFrame:
    """Row count, priced-row count, mean, lowest and highest price per coin and month."""
    rows = clean_price(panel.select(key, time, price), price)
    return (rows.groupBy(key, month_start(time).alias("year_month"))
                .agg(F.count(F.lit(1)).alias("n_rows"),
                     F.count(price).alias("n_priced"),
                     F.avg(price).alias("avg_price"),
                     F.min(price).alias("min_price"),
                     F.max(price).alias("max_price")))


def monthly_table_audit(panel: DataFrame, stored: DataFrame, key: str = "coin_id",
                        time: str = "date", price: str = "price") -> DataFrame:
    """Every disagreement between a stored monthly table and a recomputation.

    ``missing``: expected, not stored; ``orphan``: stored without daily rows
    that month; ``stale``: a stored row differs (NULL equals only NULL);
    ``repeated``: stored more than once, all equal to the expected row.

    Stored rows are reduced per pair to a count and their least and greatest
    ``(max_price, min_price)``: all rows equal the expected row exactly when
    those two agree with each other and with it.  So the recomputation is
    joined once, pair to pair.
    """
    expected = monthly_min_max(panel, key, time, price).select(
        key, "year_month", F.col("max_price").alias("expected_max"),
        F.col("min_price").alias("expected_min"), F.lit(True).alias("_expected"))
    pair = F.struct("max_price", "min_price")
    stored_pairs = stored.groupBy(key, "year_month").agg(
        F.count(F.lit(1)).alias("n_stored"), F.min(pair).alias("_lo"), F.max(pair).alias("_hi"))
    both = expected.join(stored_pairs, [key, "year_month"], "full")
    differs = (~F.col("_lo").eqNullSafe(F.col("_hi"))
               | ~F.col("_lo.max_price").eqNullSafe(F.col("expected_max"))
               | ~F.col("_lo.min_price").eqNullSafe(F.col("expected_min")))
    issue = (F.when(F.col("n_stored").isNull(), F.lit("missing"))
              .when(F.col("_expected").isNull(), F.lit("orphan"))
              .when(differs, F.lit("stale"))
              .when(F.col("n_stored") > 1, F.lit("repeated")))
    return (both.select(key, "year_month", issue.alias("issue"),
                        F.coalesce("n_stored", F.lit(0)).cast("long").alias("n_stored"),
                        "expected_max", "expected_min")
                .where(F.col("issue").isNotNull()))


def touched_months(keys: DataFrame, key: str = "coin_id", time: str = "date") -> DataFrame:
    """Distinct ``(coin_id, year_month)`` pairs of a set of keyed days."""
    return keys.select(key, month_start(time).alias("year_month")).distinct()


def refresh_monthly(stored: DataFrame, panel: DataFrame, touched: DataFrame,
                    key: str = "coin_id", time: str = "date",
                    price: str = "price") -> DataFrame:
    """The monthly table after replacing every touched pair by a recomputed row.

    Rows of untouched pairs stay exactly as stored (stale values and repeats
    included).  Touched pairs get one row from the daily table; a touched
    pair without daily rows gets both extremes NULL.  Only the touched months
    are returned, ready for a partition overwrite of those months.
    """
    months = touched.select("year_month").distinct()
    # A stored daily table partitioned by year_month joins on its partition
    # column, which lets dynamic partition pruning skip untouched months.
    if "year_month" in panel.columns:
        daily = panel.select(key, "year_month", price)
    else:
        daily = panel.select(key, month_start(time).alias("year_month"), price)
    daily = clean_price(daily, price).join(touched, [key, "year_month"], "left_semi")
    extremes = daily.groupBy(key, "year_month").agg(
        F.max(price).alias("max_price"), F.min(price).alias("min_price"))
    recomputed = (touched.join(extremes, [key, "year_month"], "left")
                         .select(key, "year_month", "max_price", "min_price"))
    kept = (stored.select(key, "year_month", "max_price", "min_price")
                  .join(months, "year_month", "left_semi")
                  .join(touched, [key, "year_month"], "left_anti"))
    return kept.unionByName(recomputed)


def delete_keys(stored: DataFrame, keys: DataFrame, key: str = "coin_id") -> DataFrame:
    """The stored monthly table without the rows of the given ``(coin_id, year_month)`` keys."""
    return stored.join(keys.select(key, "year_month").distinct(), [key, "year_month"], "left_anti")
