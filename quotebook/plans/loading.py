"""Table maintenance: the daily load and the monthly extremes table.

The stored tables live under one folder:

* ``coin_raw``         Parquet, partitioned by ``year_month``; first write wins
* ``coin_aggregated``  Parquet, partitioned by ``year_month``; one row per coin-month
* ``load_rejects``     Parquet, partitioned by ``batch_id``; unloadable landings
* ``restatements``     Parquet, partitioned by ``batch_id``; stored prices replaced on demand
* ``price_models``     Parquet; one price model per coin, refreshed on demand

The load appends new daily rows, then replaces the monthly rows of every coin-month the batch touched, then writes
the batch's rejects.  Each step is idempotent: replaying a batch, or
re-running it after a crash at any point, leaves the same tables.  Touched
months come from the incoming batch rather than from what was added, so a
replay after a crash between two steps still repairs the monthly table.

A day keeps its first valid landing.  A stream may read the files of its landing
in another order than they landed; a day loaded from a later landing then takes
over the earlier one when that is read.  Days that were stored before any
landing was loaded are never changed by a load.

Only one load may write the tables at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotebook.functions.dates import month_start
from quotebook.operators import landing as landing_ops
from quotebook.operators import monthly
from quotebook.operators.common import join_small, materialize, staged
from quotebook.operators.forecast import latest_models
from quotebook.sources import tables
from quotebook.sources.schemas import COIN_AGGREGATED, COIN_RAW, LOAD_REJECTS, PRICE_MODELS, RESTATEMENTS

MONTH_PARTITION = ["year_month"]
# arrival_seq: the landing batch that supplied the day, NULL for days that didn't come from a landing.
DAILY_SCHEMA = T.StructType([*COIN_RAW.fields, T.StructField("arrival_seq", T.LongType()),
                             T.StructField("year_month", T.DateType())])
RESTATEMENTS_SCHEMA = T.StructType([*RESTATEMENTS.fields, T.StructField("batch_id", T.LongType())])
REJECTS_SCHEMA = T.StructType([*LOAD_REJECTS.fields, T.StructField("batch_id", T.LongType())])


@dataclass(frozen=True)
class StoredTables:
    """Locations of the stored tables under one root folder."""

    root: str

    @property
    def coin_raw(self) -> str:
        return f"{self.root}/coin_raw"

    @property
    def coin_aggregated(self) -> str:
        return f"{self.root}/coin_aggregated"

    @property
    def load_rejects(self) -> str:
        return f"{self.root}/load_rejects"

    @property
    def restatements(self) -> str:
        return f"{self.root}/restatements"

    @property
    def price_models(self) -> str:
        return f"{self.root}/price_models"

    @property
    def landing(self) -> str:
        return f"{self.root}/landing"


def create_tables(spark: SparkSession, stored: StoredTables) -> None:
    """Create the daily, monthly and rejects tables if they do not exist."""
    tables.create_table(spark, stored.coin_raw, DAILY_SCHEMA, MONTH_PARTITION)
    tables.create_table(spark, stored.coin_aggregated, COIN_AGGREGATED, MONTH_PARTITION)
    tables.create_table(spark, stored.load_rejects, REJECTS_SCHEMA, ["batch_id"])


def read_daily(spark: SparkSession, stored: StoredTables) -> DataFrame:
    """The stored daily table, with the batch that supplied each day and the ``year_month`` partition column."""
    return tables.read_parquet(spark, stored.coin_raw, DAILY_SCHEMA)


def read_monthly(spark: SparkSession, stored: StoredTables) -> DataFrame:
    """The stored monthly extremes table."""
    return tables.read_parquet(spark, stored.coin_aggregated, COIN_AGGREGATED)


def read_rejects(spark: SparkSession, stored: StoredTables) -> DataFrame:
    """The quarantined landing rows of every batch."""
    return tables.read_parquet(spark, stored.load_rejects, REJECTS_SCHEMA).drop("batch_id")


def seed_tables(spark: SparkSession, stored: StoredTables, coin_raw: DataFrame | None,
                coin_aggregated: DataFrame | None) -> None:
    """Fill the tables with existing daily and monthly rows (creating what stays empty)."""
    if coin_raw is not None:
        tables.append_rows(coin_raw.withColumn("year_month", month_start("date")),
                           stored.coin_raw, MONTH_PARTITION)
    if coin_aggregated is not None:
        tables.append_rows(coin_aggregated, stored.coin_aggregated, MONTH_PARTITION)
    create_tables(spark, stored)


def batch_months(landing: DataFrame, currency: str = "usd") -> list:
    """The distinct months of a batch's valid landings (a list bounded by the calendar).

    Loads read only these partitions of the stored tables, so a batch costs
    what it touches, not the size of the history.
    """
    valid = landing_ops.valid_rows(landing, currency)
    return sorted(r[0] for r in valid.select(month_start("date")).distinct().collect())


def _months_of(df: DataFrame, months: list | None) -> DataFrame:
    return df if months is None else df.where(F.col("year_month").isin(months))


def append_new_days(spark: SparkSession, stored: StoredTables, landing: DataFrame,
                    currency: str = "usd", keep: bool = False, months: list | None = None,
                    parsed: DataFrame | None = None) -> DataFrame | None:
    """Append the first valid landing of every key not yet stored.

    The anti-join and the append run as one job: the scan lists the daily
    table's files when planned, and the new files are committed at the end.
    With ``keep``, the added rows are saved first and returned (a lazy frame
    would find nothing left to add once the append is done).
    """
    daily = _months_of(read_daily(spark, stored), months)
    added = landing_ops.insert_if_absent(landing, daily, currency, parsed)
    if keep:
        added = materialize(added, "added-days")
    tables.append_rows(added.withColumn("year_month", month_start("date")),
                       stored.coin_raw, MONTH_PARTITION)
    return added if keep else None


def take_earlier_landings(spark: SparkSession, stored: StoredTables, landing: DataFrame, currency: str = "usd",
                          months: list | None = None, parsed: DataFrame | None = None) -> None:
    """Where a day was loaded from a later landing than this batch holds, store the earlier one.

    Batches that come in landing order change nothing; that costs one look at the
    keys of their months.  Otherwise only the months with such days are rewritten.
    """
    daily = _months_of(read_daily(spark, stored), months)
    candidates = landing_ops.overtaken_days(landing if parsed is None else parsed, daily, currency)
    if candidates.isEmpty():
        return
    loaded = daily.select(*landing_ops.KEYS, F.struct("arrival_seq", "response").alias("loaded"))
    earlier = materialize(
        landing_ops.first_documents(landing, candidates, currency).join(loaded, landing_ops.KEYS)
        .where(F.struct("arrival_seq", "response") < F.col("loaded")).drop("loaded")
        .withColumn("year_month", month_start("date")), "earlier-days")
    rewritten = [r[0] for r in earlier.select("year_month").distinct().collect()]  # bounded by the calendar
    if rewritten:
        rows = _months_of(daily, rewritten).join(earlier, landing_ops.KEYS, "left_anti").unionByName(earlier)
        with staged(rows, "daily-rows") as saved:
            tables.overwrite_partitions(saved, stored.coin_raw, MONTH_PARTITION)


def refresh_touched_months(spark: SparkSession, stored: StoredTables, landing: DataFrame,
                           currency: str = "usd", months: list | None = None) -> DataFrame:
    """Replace the monthly rows of every coin-month with a valid landing; return them."""
    touched = monthly.touched_months(landing_ops.valid_rows(landing, currency))
    _replace_monthly_rows(spark, stored, touched, months)
    return touched


def _replace_monthly_rows(spark: SparkSession, stored: StoredTables, touched: DataFrame, months: list | None) -> None:
    rows = monthly.refresh_monthly(_months_of(read_monthly(spark, stored), months),
                                   _months_of(read_daily(spark, stored), months), touched)
    # The new rows are computed from the monthly table they replace: save
    # them before the overwrite deletes their sources.
    with staged(rows, "monthly-rows") as saved:
        tables.overwrite_partitions(saved, stored.coin_aggregated, MONTH_PARTITION)


def quarantine_rejects(stored: StoredTables, landing: DataFrame, batch_id: int,
                       currency: str = "usd") -> None:
    """Write the batch's unloadable rows under its own ``batch_id`` partition."""
    rejects = landing_ops.load_rejects(landing, currency).withColumn(
        "batch_id", F.lit(batch_id).cast("long"))
    tables.overwrite_partitions(rejects, stored.load_rejects, ["batch_id"], cluster=False)


def load_batch(spark: SparkSession, stored: StoredTables, landing: DataFrame, batch_id: int,
               currency: str = "usd") -> None:
    """Apply one batch of landed rows: new days, touched months, rejects.

    The prices are parsed once and kept without the documents (memory, then disk)
    for the three steps; a lost block is recomputed from the landing.  Documents
    are read again for the days to be added only.
    """
    parsed = landing_ops.parsed_landing(landing, currency).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        months = batch_months(parsed, currency)
        if months:
            take_earlier_landings(spark, stored, landing, currency, months, parsed)
            append_new_days(spark, stored, landing, currency, months=months, parsed=parsed)
            refresh_touched_months(spark, stored, parsed, currency, months=months)
        quarantine_rejects(stored, parsed, batch_id, currency)
    finally:
        parsed.unpersist()


def batch_label(landing: DataFrame) -> int:
    """A batch's label: the same when it is replayed, another for other landed rows."""
    row_hash = F.xxhash64("coin_id", "date", "arrival_seq", "status", "landed_at", "response").cast("decimal(38,0)")
    total = landing.agg(F.count("*").alias("many"), F.sum(row_hash).alias("total"))
    return total.select(F.shiftrightunsigned(F.xxhash64("many", "total"), 1)).first()[0]


def restate_prices(spark: SparkSession, stored: StoredTables, landing: DataFrame, batch_id: int,
                   currency: str = "usd") -> DataFrame:
    """Give stored days the price and document of their latest valid landing where the price differs.

    Returns the restated days; see :func:`replace_days`.
    """
    differing = materialize(landing_ops.stored_vs_landed(read_daily(spark, stored), landing, currency)
                            .withColumnRenamed("landed_arrival_seq", "arrival_seq"), "differing-days")
    return replace_days(spark, stored, landing_ops.last_documents(landing, differing, currency), batch_id)


def repair_glitches(spark: SparkSession, stored: StoredTables, landing: DataFrame, batch_id: int,
                    currency: str = "usd") -> DataFrame:
    """Replace stored prices that can't be right by a plausible landing of the day, if there is one.

    Returns all suspect days as they were judged, with ``new_price``; see :func:`replace_days`.
    """
    suspects = materialize(landing_ops.suspect_prices(read_daily(spark, stored)), "suspect-days")
    replaced = replace_days(spark, stored, landing_ops.plausible_documents(landing, suspects, currency=currency), batch_id)
    return suspects.join(replaced.select(*landing_ops.KEYS, F.col("price").alias("new_price")), landing_ops.KEYS, "left")


def replace_days(spark: SparkSession, stored: StoredTables, days: DataFrame, batch_id: int) -> DataFrame:
    """Give stored days another price and document: ``days`` has both, and the ``arrival_seq`` they come from.

    Returns the replaced days.  What they replace is logged first, under
    ``batch_id``.  The months of the batch's log are then refreshed, so a run
    repeated after a crash at any point completes the first one, and one
    repeated after success changes nothing.
    """
    tables.create_table(spark, stored.restatements, RESTATEMENTS_SCHEMA, ["batch_id"])
    daily = read_daily(spark, stored)
    restated = materialize(days.withColumn("year_month", month_start("date")), "restated-days")
    months = [r[0] for r in restated.select("year_month").distinct().collect()]  # bounded by the calendar
    log = tables.read_parquet(spark, stored.restatements, RESTATEMENTS_SCHEMA).where(F.col("batch_id") == batch_id)
    if months:
        old = _months_of(daily, months).select(*landing_ops.KEYS, F.col("price").alias("old_price"),
                                               F.col("response").alias("old_response"))
        replaced = (restated.drop("response").join(old, landing_ops.KEYS)
                    .join(log.select(*landing_ops.BATCH), landing_ops.BATCH, "left_anti"))
        tables.append_rows(replaced.select(*RESTATEMENTS.fieldNames(), F.lit(batch_id).cast("long").alias("batch_id")),
                           stored.restatements, ["batch_id"])
        new = restated.select(*landing_ops.KEYS, F.struct("price", "response").alias("new"))
        stored_values = F.struct("price", "response")
        rows = (_months_of(daily, months).join(new, landing_ops.KEYS, "left")
                .withColumn("new", F.coalesce("new", stored_values))
                .select(*landing_ops.KEYS, "new.price", "new.response", "year_month"))
        with staged(rows, "daily-rows") as saved:
            tables.overwrite_partitions(saved, stored.coin_raw, MONTH_PARTITION)
    log = tables.read_parquet(spark, stored.restatements, RESTATEMENTS_SCHEMA).where(F.col("batch_id") == batch_id)
    touched = monthly.touched_months(log)
    months = [r[0] for r in touched.select("year_month").distinct().collect()]
    if months:
        _replace_monthly_rows(spark, stored, touched, months)
    return restated


def read_models(spark: SparkSession, stored: StoredTables) -> DataFrame:
    """The stored price models, coins without one included."""
    return tables.read_parquet(spark, stored.price_models, PRICE_MODELS)


def refresh_models(spark: SparkSession, stored: StoredTables, calendar: DataFrame) -> int:
    """Fit the price models of the coins whose days changed since their model was stored; return how many.

    A digest of each coin's days and prices tells which changed, however that came
    about, so a run that stopped half-way is completed by the next one.  The other
    models stay as they are.
    """
    tables.create_table(spark, stored.price_models, PRICE_MODELS)
    daily, models = read_daily(spark, stored), read_models(spark, stored)
    made_from = ["coin_id", "n_days", "content"]
    current = daily.groupBy("coin_id").agg(F.count("*").alias("n_days"), F.bit_xor(F.xxhash64("date", "price")).alias("content"))
    changed = materialize(current.join(models.select(*made_from), made_from, "left_anti"), "changed-coins")
    many = changed.count()
    if many:
        fitted = latest_models(join_small(daily, changed.select("coin_id"), "coin_id", "left_semi"), calendar)
        rows = (changed.join(fitted, "coin_id", "left").select(*PRICE_MODELS.fieldNames())
                .union(join_small(models, changed.select("coin_id"), "coin_id", "left_anti")))
        with staged(rows, "price-models") as saved:
            tables.overwrite_table(saved, stored.price_models)
    return many


def rebuild_monthly(spark: SparkSession, stored: StoredTables) -> None:
    """Replace the whole monthly table by a recomputation from the daily table."""
    with staged(monthly.monthly_min_max(read_daily(spark, stored)), "monthly-rows") as rows:
        tables.overwrite_table(rows, stored.coin_aggregated, MONTH_PARTITION)


def delete_monthly_keys(spark: SparkSession, stored: StoredTables, keys: DataFrame) -> None:
    """Remove the monthly rows of the given ``(coin_id, year_month)`` keys, keep all others.

    Only the months named by the keys are rewritten.  When a month loses all
    of its rows, the table is rewritten whole, since a partition overwrite
    cannot empty a partition.
    """
    with staged(keys.select("coin_id", "year_month").distinct(), "monthly-keys") as keys:
        current = read_monthly(spark, stored)
        months = keys.select("year_month").distinct()
        remaining = monthly.delete_keys(current.join(months, "year_month", "left_semi"), keys)
        with staged(remaining, "monthly-rows") as remaining:
            had_rows = current.join(months, "year_month", "left_semi").select("year_month")
            emptied = had_rows.join(remaining.select("year_month"), "year_month",
                                    "left_anti").limit(1).count()
            if not emptied:
                tables.overwrite_partitions(remaining, stored.coin_aggregated, MONTH_PARTITION)
                return
        with staged(monthly.delete_keys(current, keys), "monthly-rows") as whole:
            tables.overwrite_table(whole, stored.coin_aggregated, MONTH_PARTITION)


def compact_months(spark: SparkSession, stored: StoredTables, months: list) -> None:
    """Rewrite the given month partitions of the daily table into few, larger files.

    Streaming loads append a few files per micro-batch; compacting closed
    months keeps scans of the history cheap.  Rows are unchanged.  Run it
    between loads: like them, it must be the only writer of the table.
    """
    if not months:
        return
    rows = _months_of(read_daily(spark, stored), months)
    with staged(rows, "daily-rows") as saved:
        tables.overwrite_partitions(saved, stored.coin_raw, MONTH_PARTITION)
