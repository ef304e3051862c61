"""Jobs that write tables: the daily load, monthly upkeep, landing and sinks.

Each job takes ``(spark, tables_dir)``: it seeds a fresh set of stored tables
from the given ones (under the session's shared checkpoint folder, or under
``work_root``), performs its writes there, and returns the written table as
read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotebook.functions.dates import month_start
from quotebook.plans import loading
from quotebook.plans.loading import StoredTables
from quotebook.session import new_work_dir
from quotebook.sources import landing as landing_src
from quotebook.sources import sql as sql_src
from quotebook.sources import tables
from quotebook.sources.schemas import COIN_AGGREGATED, COIN_RAW
from quotebook.sources.tables import read_table

DELETE_MONTH = "2023-06-01"
RECENT_ROWS_QUERY = "select coin_id, date, price from coin_raw where date >= date '2023-01-01'"


def _stored(spark: SparkSession, name: str, work_root: str | None) -> StoredTables:
    return StoredTables(work_root or new_work_dir(spark, name))


def _seeded(spark: SparkSession, tables_dir: str, name: str, work_root: str | None,
            daily: bool = True, monthly: bool = True) -> StoredTables:
    """Stored tables under a fresh folder, filled from the given tables the job uses."""
    stored = _stored(spark, name, work_root)
    loading.seed_tables(spark, stored,
                        read_table(spark, tables_dir, "coin_raw") if daily else None,
                        read_table(spark, tables_dir, "coin_aggregated") if monthly else None)
    return stored


def _daily_rows(spark: SparkSession, stored: StoredTables) -> DataFrame:
    return loading.read_daily(spark, stored).select(*COIN_RAW.fieldNames())


def daily_load_job(spark: SparkSession, tables_dir: str, currency: str = "usd",
                   work_root: str | None = None) -> DataFrame:
    """Apply the whole landing to the daily table; refresh touched months; quarantine rejects.

    Returns the daily table after the load.
    """
    stored = _seeded(spark, tables_dir, "daily-load", work_root)
    landed = read_table(spark, tables_dir, "snapshot_landing")
    loading.load_batch(spark, stored, landed, loading.batch_label(landed), currency)
    return _daily_rows(spark, stored)


def price_restatement_job(spark: SparkSession, tables_dir: str, currency: str = "usd",
                          work_root: str | None = None) -> DataFrame:
    """Apply the landing's later corrections to the stored days; log what they replace; refresh their months.

    Returns the daily table afterwards, with ``restated`` marking the corrected days.
    """
    stored = _seeded(spark, tables_dir, "price-restatement", work_root)
    landed = read_table(spark, tables_dir, "snapshot_landing")
    restated = loading.restate_prices(spark, stored, landed, loading.batch_label(landed), currency)
    marked = restated.select("coin_id", "date", F.lit(True).alias("restated"))
    return (_daily_rows(spark, stored).join(marked, ["coin_id", "date"], "left")
            .withColumn("restated", F.coalesce("restated", F.lit(False))))


def glitch_repair_job(spark: SparkSession, tables_dir: str, currency: str = "usd",
                      work_root: str | None = None) -> DataFrame:
    """Replace stored prices that can't be right by plausible landings; log them; refresh their months.

    Returns the suspect days with the price they had, the usual one and the new one, if any.
    """
    stored = _seeded(spark, tables_dir, "glitch-repair", work_root)
    landed = read_table(spark, tables_dir, "snapshot_landing")
    return loading.repair_glitches(spark, stored, landed, loading.batch_label(landed), currency)


def model_refresh_job(spark: SparkSession, tables_dir: str, currency: str = "usd",
                      work_root: str | None = None) -> DataFrame:
    """Load the landing, refit the price models of the coins it changed, and forecast each coin's next price.

    With the ``work_root`` of an earlier run, it goes on from the tables and models stored there.
    """
    stored = _stored(spark, "model-refresh", work_root)
    if not tables.exists(spark, stored.coin_raw):
        stored = _seeded(spark, tables_dir, "model-refresh", stored.root)
    landed = read_table(spark, tables_dir, "snapshot_landing")
    loading.load_batch(spark, stored, landed, loading.batch_label(landed), currency)
    loading.refresh_models(spark, stored, read_table(spark, tables_dir, "holiday_calendar"))
    return loading.read_models(spark, stored).where("pred is not null").select("coin_id", "date", "n_rows", "price", "pred")


def insert_if_absent(spark: SparkSession, tables_dir: str, currency: str = "usd",
                     work_root: str | None = None) -> DataFrame:
    """Append the first valid landing of every unstored key to the daily table.

    Returns the added rows (saved before the append, so reading them later
    does not recompute against the grown table).
    """
    stored = _seeded(spark, tables_dir, "insert-if-absent", work_root, monthly=False)
    landed = read_table(spark, tables_dir, "snapshot_landing")
    return loading.append_new_days(spark, stored, landed, currency, keep=True).select(*COIN_RAW.fieldNames())


def monthly_rollup_upsert(spark: SparkSession, tables_dir: str, currency: str = "usd",
                          work_root: str | None = None) -> DataFrame:
    """Load the landing, then replace the monthly rows of every touched coin-month.

    Returns the monthly table after the refresh.
    """
    stored = _seeded(spark, tables_dir, "monthly-upsert", work_root)
    landed = read_table(spark, tables_dir, "snapshot_landing")
    loading.load_batch(spark, stored, landed, loading.batch_label(landed), currency)
    return loading.read_monthly(spark, stored)


def monthly_rollup_rebuild(spark: SparkSession, tables_dir: str,
                           work_root: str | None = None) -> DataFrame:
    """Overwrite the monthly table with a recomputation from the daily table."""
    stored = _seeded(spark, tables_dir, "monthly-rebuild", work_root)
    # The rebuild replaces the whole monthly table, stale and orphaned rows included.
    loading.rebuild_monthly(spark, stored)
    return loading.read_monthly(spark, stored)


def delete_by_key(spark: SparkSession, tables_dir: str, month: str = DELETE_MONTH,
                  work_root: str | None = None) -> DataFrame:
    """Remove the monthly rows of every coin with a successful landing in ``month``."""
    stored = _seeded(spark, tables_dir, "delete-by-key", work_root, daily=False)
    lo = F.lit(month).cast("date")
    landed = read_table(spark, tables_dir, "snapshot_landing")
    keys = (landed.where((F.col("status") == 200) & F.col("coin_id").isNotNull()
                         & (month_start("date") == month_start(lo)))
                  .select("coin_id", month_start("date").alias("year_month")))
    loading.delete_monthly_keys(spark, stored, keys)
    return loading.read_monthly(spark, stored)


def table_append_sink(spark: SparkSession, tables_dir: str,
                      work_root: str | None = None) -> DataFrame:
    """Append the monthly table twice to a new empty table and read it back."""
    target = f"{_stored(spark, 'append-sink', work_root).root}/coin_aggregated_copy"
    tables.create_table(spark, target, COIN_AGGREGATED)
    rows = read_table(spark, tables_dir, "coin_aggregated")
    tables.append_rows(rows, target)
    tables.append_rows(rows, target)
    return tables.read_parquet(spark, target, COIN_AGGREGATED)


def sql_query_source(spark: SparkSession, tables_dir: str,
                     query: str = RECENT_ROWS_QUERY) -> DataFrame:
    """Run a SQL query over the daily table, typed as ``coin_id, date, price``."""
    schema = T.StructType([COIN_RAW["coin_id"], COIN_RAW["date"], COIN_RAW["price"]])
    return sql_src.run_sql(spark, query, {"coin_raw": read_table(spark, tables_dir, "coin_raw")},
                           schema)


def land_snapshots(spark: SparkSession, tables_dir: str, work_root: str | None = None,
                   fmt: str = landing_src.LANDING_FORMAT) -> DataFrame:
    """Append the successful landed documents to a landing folder and read back the latest."""
    folder = _stored(spark, "landing", work_root).landing
    landing_src.land_documents(read_table(spark, tables_dir, "snapshot_landing"), folder, fmt)
    return landing_src.latest_documents(landing_src.read_landed(spark, folder, fmt))


def load_rejects_table(spark: SparkSession, tables_dir: str, currency: str = "usd",
                       work_root: str | None = None) -> DataFrame:
    """Quarantine the landing's unloadable rows in the rejects table and read them back."""
    stored = _stored(spark, "load-rejects", work_root)
    loading.create_tables(spark, stored)
    landed = read_table(spark, tables_dir, "snapshot_landing")
    loading.quarantine_rejects(stored, landed, loading.batch_label(landed), currency)
    return loading.read_rejects(spark, stored)

