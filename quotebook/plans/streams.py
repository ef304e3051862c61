"""Streaming jobs over a folder of landed snapshot files.

Each job starts from the stored tables of ``tables_dir``, streams the
``snapshot_landing`` files of that folder (or a landing folder passed as
``landing_dir``, JSON by day as the backfill writes it unless
``landing_format`` says otherwise) until everything available is processed,
and returns the maintained table as read back from storage.  Re-running a job with the same
``work_root`` resumes from its checkpoint: files already processed are not
read again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotebook.plans import loading
from quotebook.plans.loading import StoredTables
from quotebook.session import new_work_dir
from quotebook.sources import tables
from quotebook.sources.landing import LANDING_FORMAT, landing_stream
from quotebook.sources.schemas import COIN_RAW
from quotebook.sources.tables import read_table
from quotebook.streaming import loader

# The landing table: one file, or a folder of part files.
LANDING_FILES = "snapshot_landing*.parquet"
QUALITY_SCHEMA = T.StructType([
    T.StructField("year_month", T.DateType()),
    *[T.StructField(name, T.LongType()) for name in
      ["n_rows", "n_valid", "n_null_key", "n_fetch_failed", "n_no_price"]],
])


def _source(spark: SparkSession, tables_dir: str, landing_dir: str | None,
            max_files_per_trigger: int | None, landing_format: str) -> DataFrame:
    if landing_dir:
        return landing_stream(spark, landing_dir, fmt=landing_format,
                              max_files_per_trigger=max_files_per_trigger)
    return landing_stream(spark, f"{tables_dir}/{LANDING_FILES}", fmt="parquet",
                          max_files_per_trigger=max_files_per_trigger)


def _prepared(spark: SparkSession, tables_dir: str, name: str,
              work_root: str | None) -> StoredTables:
    stored = StoredTables(work_root or new_work_dir(spark, name))
    if not tables.exists(spark, stored.coin_raw):
        loading.seed_tables(spark, stored, read_table(spark, tables_dir, "coin_raw"),
                            read_table(spark, tables_dir, "coin_aggregated"))
    return stored


def run_ingest(spark: SparkSession, tables_dir: str, work_root: str | None = None,
               landing_dir: str | None = None, max_files_per_trigger: int | None = None,
               currency: str = "usd", landing_format: str = LANDING_FORMAT) -> StoredTables:
    """Stream the landing into the stored tables until all available files are loaded."""
    stored = _prepared(spark, tables_dir, "stream-ingest", work_root)
    source = _source(spark, tables_dir, landing_dir, max_files_per_trigger, landing_format)
    query = loader.start_ingest(source, stored, f"{stored.root}/_checkpoints/ingest", currency)
    query.awaitTermination()
    return stored


def stream_ingest(spark: SparkSession, tables_dir: str, work_root: str | None = None,
                  landing_dir: str | None = None,
                  max_files_per_trigger: int | None = None,
                  landing_format: str = LANDING_FORMAT) -> DataFrame:
    """The daily table after streaming the whole landing into it."""
    stored = run_ingest(spark, tables_dir, work_root, landing_dir, max_files_per_trigger,
                        landing_format=landing_format)
    return loading.read_daily(spark, stored).select(*COIN_RAW.fieldNames())


def stream_monthly_rollup(spark: SparkSession, tables_dir: str, work_root: str | None = None,
                          landing_dir: str | None = None,
                          max_files_per_trigger: int | None = None,
                          landing_format: str = LANDING_FORMAT) -> DataFrame:
    """The monthly table kept current by the same streaming load."""
    stored = run_ingest(spark, tables_dir, work_root, landing_dir, max_files_per_trigger,
                        landing_format=landing_format)
    return loading.read_monthly(spark, stored)


def load_first_files(spark: SparkSession, tables_dir: str, work_root: str, files: int = 1,
                     landing_dir: str | None = None, landing_format: str = LANDING_FORMAT) -> StoredTables:
    """Load one micro-batch of at most ``files`` landed files, then stop the stream.

    :func:`run_ingest` with the same ``work_root`` goes on from there.
    """
    stored = _prepared(spark, tables_dir, "stream-ingest", work_root)
    source = _source(spark, tables_dir, landing_dir, files, landing_format)
    query = loader.start_ingest(source, stored, f"{stored.root}/_checkpoints/ingest", processing_time="1 day")
    try:
        # The next trigger is a day away: once the stream waits, its first batch is done.
        while not query.awaitTermination(1) and not query.status["message"].startswith("Waiting"):
            pass
    finally:
        query.stop()
    return stored


def stream_daily_load_job(spark: SparkSession, tables_dir: str, work_root: str | None = None,
                          landing_dir: str | None = None, max_files_per_trigger: int | None = None,
                          landing_format: str = LANDING_FORMAT) -> DataFrame:
    """Rows and distinct keys of the three tables that one landing stream keeps current.

    The stream is stopped after its first file and started again, as a deployment
    would do; the checkpoint and the stored tables carry it over the stop.
    """
    root = work_root or new_work_dir(spark, "stream-load")
    load_first_files(spark, tables_dir, root, landing_dir=landing_dir, landing_format=landing_format)
    stored = run_ingest(spark, tables_dir, root, landing_dir, max_files_per_trigger, landing_format=landing_format)

    def size(name: str, rows: DataFrame, day: str = "date") -> DataFrame:
        return rows.agg(F.count("*").alias("n_rows"), F.count_distinct(F.struct("coin_id", day)).alias("n_keys")).select(
            F.lit(name).alias("table_name"), "n_rows", "n_keys")

    return reduce(DataFrame.union, [
        size("coin_raw", loading.read_daily(spark, stored)),
        size("coin_aggregated", loading.read_monthly(spark, stored), "year_month"),
        size("load_rejects", loading.read_rejects(spark, stored))])


def stream_load_rejects(spark: SparkSession, tables_dir: str, work_root: str | None = None,
                        landing_dir: str | None = None,
                        max_files_per_trigger: int | None = None,
                        landing_format: str = LANDING_FORMAT) -> DataFrame:
    """The quarantine table filled continuously from the landing stream."""
    stored = StoredTables(work_root or new_work_dir(spark, "stream-rejects"))
    loading.create_tables(spark, stored)
    source = _source(spark, tables_dir, landing_dir, max_files_per_trigger, landing_format)
    loader.start_rejects(source, stored, f"{stored.root}/_checkpoints/rejects").awaitTermination()
    return loading.read_rejects(spark, stored)


def stream_landing_quality_summary(spark: SparkSession, tables_dir: str,
                                   work_root: str | None = None, landing_dir: str | None = None,
                                   max_files_per_trigger: int | None = None,
                                   landing_format: str = LANDING_FORMAT) -> DataFrame:
    """Per-month landing quality counts kept current from the landing stream."""
    root = work_root or new_work_dir(spark, "stream-quality")
    summary = f"{root}/landing_quality"
    tables.create_table(spark, summary, QUALITY_SCHEMA)
    source = _source(spark, tables_dir, landing_dir, max_files_per_trigger, landing_format)
    loader.start_quality_summary(source, summary, f"{root}/_checkpoints/quality") \
          .awaitTermination()
    return tables.read_parquet(spark, summary, QUALITY_SCHEMA)


def stream_latest_snapshot(spark: SparkSession, tables_dir: str, work_root: str | None = None,
                           landing_dir: str | None = None,
                           max_files_per_trigger: int | None = None,
                           landing_format: str = LANDING_FORMAT) -> DataFrame:
    """The latest status-200 document of every coin and day, kept from the landing stream."""
    root = work_root or new_work_dir(spark, "stream-latest")
    latest = f"{root}/latest_snapshot"
    loader.create_latest_table(spark, latest)
    source = _source(spark, tables_dir, landing_dir, max_files_per_trigger, landing_format)
    loader.start_latest_snapshot(source, latest, f"{root}/_checkpoints/latest") \
          .awaitTermination()
    return loader.read_latest(spark, latest)
