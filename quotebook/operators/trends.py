"""Trends: stretches of a coin's history in which its price grew or fell at a steady rate."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotebook.functions.json_fields import finite_or_null

SCHEMA = "coin_id string, start_date date, end_date date, n_points long, daily_growth double"


def divide(x: np.ndarray, y: np.ndarray, penalty: float) -> list[int]:
    """First points of the cheapest division of a series into straight lines.

    A line costs ``penalty`` plus the squares of its points' distances.  The cheapest
    division of the first points is found for every length in turn; a start that is
    beaten by more than what it could still save is never looked at again.
    """
    columns = np.stack([np.ones_like(y), x - x.mean(), y - y.mean()])
    sums = np.zeros((6, len(x) + 1))
    np.cumsum([columns[0], columns[1], columns[2], columns[1] ** 2, columns[2] ** 2, columns[1] * columns[2]], axis=1, out=sums[:, 1:])
    cost, came_from, starts = np.zeros(len(x) + 1), np.zeros(len(x) + 1, np.int64), np.zeros(1, np.int64)
    for end in range(1, len(x) + 1):
        n, sx, sy, sxx, syy, sxy = sums[:, [end]] - sums[:, starts]
        across, both = sxx - sx ** 2 / n, sxy - sx * sy / n
        squares = syy - sy ** 2 / n - np.divide(both ** 2, across, out=np.zeros_like(both), where=n > 1)
        total = cost[starts] + np.where(n > 2, np.maximum(squares, 0), 0)
        best = total.argmin()
        cost[end], came_from[end] = total[best] + penalty, starts[best]
        starts = np.append(starts[total <= cost[end] + 1e-9], end)
    cuts = [len(x)]
    while cuts[-1]:
        cuts.append(int(came_from[cuts[-1]]))
    return cuts[:0:-1]


def price_trends(panel: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Divide every coin's positive prices into trends of steady growth, the cheapest way.

    The logarithm of the price is fitted by a line over the days; each trend costs
    ``penalty``.  A coin has at most one point per calendar day, which bounds a group.
    """
    points = (panel.select("coin_id", "date", finite_or_null(F.col("price")).alias("price")).where("price > 0")
              .select("coin_id", F.unix_date("date").alias("day"), F.ln("price").alias("level")))

    def trends(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("day")
        x, y = rows["day"].to_numpy(np.float64), rows["level"].to_numpy()
        firsts = divide(x, y, penalty)
        found = []
        for a, b in zip(firsts, [*firsts[1:], len(x)]):
            away = x[a:b] - x[a:b].mean()
            growth = np.expm1(away @ (y[a:b] - y[a:b].mean()) / (away @ away)) if b - a > 1 else None
            found.append((rows["coin_id"].iloc[0], *np.array([x[a], x[b - 1]], "datetime64[D]").tolist(), b - a, growth))
        return pd.DataFrame(found, columns=["coin_id", "start_date", "end_date", "n_points", "daily_growth"])

    return points.groupBy("coin_id").applyInPandas(trends, SCHEMA)
