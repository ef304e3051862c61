"""Deal a table out in key order without sorting it in one task.

The table is cut into key ranges of about equal row counts.  Every range ends up
in its own partition, so tasks can walk rows in order, and a task knows which row
follows its last one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def range_starts(df: DataFrame, key: str, ranges: int) -> list[int]:
    """The smallest key of each range, ascending; at most ``ranges`` keys that occur in ``df``.

    The first is the smallest key of all.  An empty table has none.
    """
    if ranges < 1:
        raise ValueError("ranges must be at least 1")
    cuts = [i / ranges for i in range(1, ranges)]
    row = df.agg(F.min(key).alias("low"),
                 F.percentile_approx(key, F.array(*map(F.lit, cuts or [0.5])), 20 * ranges + 1000).alias("cuts")
                 ).first()
    if row.low is None:
        return []
    return sorted({row.low, *(row.cuts if cuts else [])})


def range_number(key: Column | str, starts: list[int]) -> Column:
    """Index of the range that holds ``key``: the last start that isn't above it.

    The starts are few (one per partition), so a binary search is written out as
    nested conditions, which compiles to plain code.
    """
    key = F.col(key) if isinstance(key, str) else key

    def pick(low: int, high: int) -> Column:
        if high - low <= 1:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(key < F.lit(starts[middle]), pick(low, middle)).otherwise(pick(middle, high))

    return pick(0, max(1, len(starts)))


def ranges_for(df: DataFrame) -> int:
    """How many ranges a table is dealt over: the session's shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def in_ranges(df: DataFrame, key: str, starts: list[int], number: str = "range_number") -> DataFrame:
    """Send every range to its own partition and sort it by ``key`` there."""
    return (df.withColumn(number, range_number(key, starts))
            .repartitionById(max(1, len(starts)), F.col(number))
            .sortWithinPartitions(number, key))


def in_ranges_with_next(df: DataFrame, key: str, starts: list[int]) -> DataFrame:
    """Like :func:`in_ranges`, but every partition ends with a copy of the row that follows it.

    Such a row has ``is_guest`` set; after the last row of all comes the first.
    Keys must be unique for this to hold exactly one guest.
    """
    many = max(1, len(starts))
    here = range_number(key, starts)
    own = F.struct(here.alias("range_number"), F.lit(False).alias("is_guest"))
    guest = F.struct(F.pmod(here - 1, F.lit(many)).alias("range_number"), F.lit(True).alias("is_guest"))
    places = F.when(F.col(key).isin(starts), F.array(own, guest)).otherwise(F.array(own))
    return (df.select("*", F.inline(places))
            .repartitionById(many, F.col("range_number"))
            .sortWithinPartitions("range_number", "is_guest", key))
