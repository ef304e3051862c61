"""Helpers shared by the panel operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotebook.functions.json_fields import nan_to_null
from quotebook.session import new_work_dir

# Broadcast a join side only when a count has shown it holds at most this many
# rows; otherwise the join shuffles both sides and AQE decides at run time.
BROADCAST_ROW_LIMIT = 200_000


def series_window(key: str = "coin_id", order: str = "date") -> WindowSpec:
    """Rows of one series in time order.  Offsets and frames count rows, not days."""
    return Window.partitionBy(key).orderBy(order)


def clean_price(df: DataFrame, price: str = "price") -> DataFrame:
    """Read a stored NaN price as NULL, so it cannot poison averages and extremes."""
    return df.withColumn(price, nan_to_null(F.col(price)))


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once to a fresh Parquet folder in the shared checkpoint folder; read it back.

    This cuts the lineage: used before overwriting a table that ``df`` was
    computed from, and to make later steps read saved rows instead of
    recomputing (or re-fetching) them.  Unlike ``DataFrame.checkpoint``, the
    rows are computed by a single job.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def staged(df: DataFrame, name: str = "stage") -> Iterator[DataFrame]:
    """Like :func:`materialize`, for use within one step: the saved rows are
    deleted when the block succeeds (the folder was made here, in this run).
    If it fails, the table they were meant for may be half written: they are
    kept, and the error names their folder.

    Use it when the rows only feed a write inside the block, such as the new
    contents of partitions that replace their own sources.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    except BaseException as error:
        error.add_note(f"The rows to be written are kept in {path}")
        raise
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def join_small(large: DataFrame, small: DataFrame, on: list[str] | str, how: str = "left",
               row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join ``small`` onto ``large``, broadcasting it only after counting it.

    The count proves the size bound the broadcast relies on; a side over the
    limit falls back to a shuffled join.
    """
    if small.count() <= row_limit:
        small = F.broadcast(small)
    return large.join(small, on, how)

