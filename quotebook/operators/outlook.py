"""What the price history says about trading rules and about the days ahead.

All of it works on the finite prices of each coin; neighbours are rows, horizons are
calendar days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotebook.functions.json_fields import finite_or_null
from quotebook.operators.common import series_window
from quotebook.operators.rebound import price_drop_flag

QUANTILES = {"low": 0.05, "middle": 0.5, "high": 0.95}


def drop_strategy(panel: DataFrame, streak: int = 3) -> DataFrame:
    """Profit, by day of sale, of buying one dollar's worth after ``streak`` drops and selling a row later.

    ``usual_profit`` is what as many purchases of any coin made on average that day.
    """
    w = series_window()
    rows = panel.select("coin_id", "date", finite_or_null(F.col("price")).alias("price"))
    steps = rows.select("coin_id", "date", "price", price_drop_flag(F.col("price"), F.lag("price").over(w)).alias("drop"),
                        F.lead("price").over(w).alias("next_price"), F.lead("date").over(w).alias("sold"))
    trades = (steps.withColumn("drops", F.sum("drop").over(w.rowsBetween(1 - streak, 0)))
              .where((F.col("price") > 0) & F.col("next_price").isNotNull())
              .select("sold", (F.col("next_price") / F.col("price") - 1).alias("gain"), (F.col("drops") == streak).alias("chosen")))
    days = trades.groupBy(F.col("sold").alias("date")).agg(
        F.count_if("chosen").alias("n_trades"), F.sum(F.when(F.col("chosen"), F.col("gain"))).alias("profit"),
        (F.count_if("chosen") * F.avg("gain")).alias("usual_profit")).where("n_trades > 0")
    so_far = Window.orderBy("date")  # one row a day: the calendar bounds this single partition
    return days.select("*", F.sum("profit").over(so_far).alias("total_profit"), F.sum("usual_profit").over(so_far).alias("total_usual_profit"))


def price_ranges(panel: DataFrame, horizons: int = 30) -> DataFrame:
    """Per coin and horizon in days, the range its price would reach if it moved as it has before.

    Every two prices that many days apart give one change.  All horizons are read off the
    same sorted rows of a coin, so the panel is shuffled once.
    """
    by_day = Window.partitionBy("coin_id").orderBy("day")
    rows = panel.select("coin_id", "date", F.unix_date("date").alias("day"), finite_or_null(F.col("price")).alias("price"))
    later = F.array(*[F.max("price").over(by_day.rangeBetween(h, h)) for h in range(1, horizons + 1)])
    latest = F.max(F.when(F.col("price").isNotNull(), F.struct("date", "price"))).over(Window.partitionBy("coin_id"))
    changes = (rows.select("coin_id", "price", later.alias("later"), latest.alias("latest")).where("price > 0")
               .select("coin_id", "price", "latest", F.posexplode("later").alias("before", "later")).where("later is not null"))
    found = changes.groupBy("coin_id", (F.col("before") + 1).alias("horizon")).agg(
        F.max("latest").alias("latest"), F.count("*").alias("n_changes"),
        F.percentile(F.col("later") / F.col("price"), F.array(*map(F.lit, QUANTILES.values()))).alias("at"))
    return found.select("coin_id", "horizon", F.date_add("latest.date", F.col("horizon")).alias("date"), "n_changes",
                        *[(F.col("latest.price") * F.col("at")[i]).alias(name) for i, name in enumerate(QUANTILES)])
