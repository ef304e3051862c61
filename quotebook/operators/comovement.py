"""Coins whose daily returns move together.

Every two coins are compared, but not as a join: coins are dealt into blocks, and each
pair of blocks is one task that correlates all their series by a few matrix products and
keeps only the best few partners of every coin.  Series travel as plain arrays of days and
returns, so a task holds little more than the matrices of its two blocks, however many coins there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotebook.functions.json_fields import finite_or_null

BLOCK = 400
_SAME = 1e-9    # below this share of the squares, a variance is checked value by value
SCHEMA = "coin_id string, other_id string, correlation double, n_days long"


def daily_returns(panel: DataFrame) -> DataFrame:
    """``coin_id``, ``day`` and ``gain`` over the calendar day before, where both prices exist and the earlier is positive."""
    rows = panel.select("coin_id", F.unix_date("date").alias("day"), finite_or_null(F.col("price")).alias("price"))
    before = F.max("price").over(Window.partitionBy("coin_id").orderBy("day").rangeBetween(-1, -1))
    return (rows.withColumn("before", before).where("before > 0 and price is not null")
            .select("coin_id", "day", (F.col("price") / F.col("before") - 1).alias("gain")))


def correlations(a: np.ndarray, b: np.ndarray, min_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Pearson's correlation and shared days of every row of ``a`` with every row of ``b``; NaN marks a missing return.

    The correlation is NaN for fewer than ``min_days`` shared days or where one series doesn't vary on them.
    """
    def parts(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        here = ~np.isnan(x)
        values = np.where(here, x, 0)
        many = np.maximum(here.sum(1, keepdims=True), 1)
        values = np.where(here, values - values.sum(1, keepdims=True) / many, 0)   # centred: sums lose no digits
        return here.astype(np.float64), values

    (in_a, va), (in_b, vb) = parts(a), parts(b)
    days = in_a @ in_b.T
    many = np.maximum(days, 1)
    sum_a, sum_b = va @ in_b.T, in_a @ vb.T
    square_a, square_b = va ** 2 @ in_b.T, in_a @ (vb ** 2).T
    spread_a, spread_b = square_a - sum_a ** 2 / many, square_b - sum_b ** 2 / many
    varies = (days >= min_days) & (spread_a > 0) & (spread_b > 0)
    for i, j in zip(*np.nonzero(varies & ((spread_a < _SAME * square_a) | (spread_b < _SAME * square_b)))):
        both = ~np.isnan(a[i]) & ~np.isnan(b[j])
        varies[i, j] = np.ptp(a[i][both]) > 0 and np.ptp(b[j][both]) > 0
    with np.errstate(invalid="ignore", divide="ignore"):
        found = (va @ vb.T - sum_a * sum_b / many) / np.sqrt(spread_a * spread_b)
    return np.where(varies, np.clip(found, -1, 1), np.nan), days


def returns_by_day(days: pa.ChunkedArray, gains: pa.ChunkedArray) -> np.ndarray:
    """One row for each series and one column for each day from the first to the last; NaN where there is no return."""
    series = np.repeat(np.arange(len(days)), pc.list_value_length(days).to_numpy())
    day = pc.list_flatten(days).to_numpy()
    start = day.min()
    table = np.full((len(days), day.max() - start + 1), np.nan)
    table[series, day - start] = pc.list_flatten(gains).to_numpy()
    return table


def co_moving_coins(panel: DataFrame, partners: int = 5, min_days: int = 90, block: int = BLOCK) -> DataFrame:
    """The ``partners`` coins whose returns correlate most with each coin's, over at least ``min_days`` shared days.

    Correlations that agree to 12 decimals tie; the smaller id goes first.
    """
    series = (daily_returns(panel).groupBy("coin_id").agg(F.collect_list(F.struct("day", "gain")).alias("returns"))
              .select("coin_id", F.col("returns.day").alias("days"), F.col("returns.gain").alias("gains")))
    blocks = max(1, -(-panel.select("coin_id").distinct().count() // block))
    own = F.pmod(F.xxhash64("coin_id"), F.lit(blocks)).cast("int")
    dealt = (series.withColumn("block", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
             .select("coin_id", "days", "gains", "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second")))

    def best(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("coin_id")
        table = returns_by_day(rows["days"], rows["gains"])
        names, own, first, second = (rows[c].to_numpy() for c in ("coin_id", "block", "first", "second"))
        in_first, in_second = own == first, own == second
        found, shared = correlations(table[in_first], table[in_second], min_days)
        if first[0] == second[0]:
            found = np.triu(found, 1) + np.where(np.tri(len(found), dtype=bool), np.nan, 0)
            found = np.fmax(found, found.T)     # each pair once, so both sides show the same number
            sides = [(names, names, found, shared)]
        else:
            sides = [(names[in_first], names[in_second], found, shared), (names[in_second], names[in_first], found.T, shared.T)]
        kept = []
        for own, others, values, many in sides:
            order = np.argsort(-np.round(np.nan_to_num(values, nan=-9), 12), axis=1, kind="stable")[:, :partners]
            row = np.repeat(np.arange(len(own)), order.shape[1])
            column = order.ravel()
            real = ~np.isnan(values[row, column])
            row, column = row[real], column[real]
            kept.append(pa.table({"coin_id": pa.array(own[row], pa.string()), "other_id": pa.array(others[column], pa.string()),
                                  "correlation": values[row, column], "n_days": many[row, column].astype(np.int64)}))
        return pa.concat_tables(kept)

    ranked = Window.partitionBy("coin_id").orderBy(F.desc(F.round("correlation", 12)), "other_id")
    return (dealt.groupBy("first", "second").applyInArrow(best, SCHEMA).withColumn("rank", F.row_number().over(ranked))
            .where(F.col("rank") <= partners).select("coin_id", "rank", "other_id", "correlation", "n_days"))
