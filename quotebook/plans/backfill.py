"""The backfill job: expand requests, fetch, land, and optionally load.

Requests are validated and expanded into distinct coin-days, each becomes a
vendor history URL, and the documents are fetched on the executors through
a caller-supplied transport.  The fetch results are written once to a fetch
log (partitioned by landing batch) before anything reads them, so no lazy
re-evaluation calls the vendor twice; the successful documents are then
appended to the landing folder and, when asked, loaded into the daily and
monthly tables as one batch.

A stopped backfill resumes: days already stored, or fetched by an earlier run,
are not requested again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotebook.operators import backfill as backfill_ops
from quotebook.operators.landing import valid_rows
from quotebook.plans import loading
from quotebook.plans.loading import StoredTables
from quotebook.sources import fetch as fetch_src
from quotebook.sources import landing as landing_src
from quotebook.sources import tables
from quotebook.sources.schemas import FETCHED_DOCUMENT

SEQ_EPOCH = dt.datetime(2019, 1, 1, tzinfo=dt.timezone.utc)

KEYS = ["coin_id", "date"]
FETCH_LOG_SCHEMA = T.StructType([*FETCHED_DOCUMENT.fields,
                                 T.StructField("arrival_seq", T.LongType()),
                                 T.StructField("landed_at", T.TimestampType())])


def arrival_seq_now() -> int:
    """The landing batch number of a fetch started now: minutes since 2019-01-01 UTC."""
    return int((dt.datetime.now(dt.timezone.utc) - SEQ_EPOCH).total_seconds() // 60)


def fetch_log_path(stored: StoredTables) -> str:
    return f"{stored.root}/fetch_log"


def _log(spark: SparkSession, stored: StoredTables) -> DataFrame:
    return tables.read_parquet(spark, fetch_log_path(stored), FETCH_LOG_SCHEMA)


def open_days(spark: SparkSession, plan: DataFrame, stored: StoredTables) -> DataFrame:
    """Planned requests whose day is neither stored nor fetched by an earlier run."""
    if tables.exists(spark, stored.coin_raw):
        plan = plan.join(loading.read_daily(spark, stored).select(*KEYS), KEYS, "left_anti")
    if tables.exists(spark, fetch_log_path(stored)):
        plan = plan.join(_log(spark, stored).where("status = 200").select(*KEYS), KEYS, "left_anti")
    return plan


def run_backfill(spark: SparkSession, requests: DataFrame, transport: fetch_src.Transport,
                 stored: StoredTables, load: bool = False, partitions: int | None = None,
                 base: str = backfill_ops.DEFAULT_HISTORY_BASE,
                 arrival_seq: int | None = None, currency: str = "usd", strict: bool = False) -> DataFrame:
    """Fetch every requested coin-day still open, land the documents and optionally load them.

    Returns this batch's fetch results (all statuses) as saved in the fetch
    log.  Invalid requests are not fetched; list them with
    :func:`quotebook.operators.backfill.request_rejects`.  The batch number
    is ``arrival_seq`` or the current minute, or the next one that the fetch log
    doesn't hold yet.  With ``strict``, the first failed fetch raises.  Loading covers all
    requested days fetched so far, those of earlier runs included.
    """
    log = fetch_log_path(stored)
    seq = arrival_seq_now() if arrival_seq is None else arrival_seq
    while tables.exists(spark, f"{log}/arrival_seq={seq}"):
        seq += 1
    plan = backfill_ops.history_request_plan(requests, base)
    fetched = fetch_src.fetch_snapshots(open_days(spark, plan, stored), transport, partitions, strict=strict)
    tables.overwrite_partitions(fetch_src.stamp_arrival(fetched, seq), log, ["arrival_seq"], cluster=False)
    batch = _log(spark, stored).where(f"arrival_seq = {seq}")
    landing_src.land_documents(batch, stored.landing)
    if load:
        loading.create_tables(spark, stored)
        so_far = _log(spark, stored).join(plan.select(*KEYS), KEYS, "left_semi").drop("url")
        loading.load_batch(spark, stored, so_far, loading.batch_label(so_far), currency)
    return batch


def finish_backfill(spark: SparkSession, requests: DataFrame, landing: DataFrame, transport: fetch_src.Transport,
                    stored: StoredTables, currency: str = "usd", strict: bool = False) -> DataFrame:
    """Finish a stopped backfill: load what has landed, fetch what is still open, load that too.

    Returns every requested coin-day with its ``source`` and its price in the daily
    table: ``stored`` or ``landed`` before the job, ``fetched`` by it, or ``failed``.  What
    was there before is noted once, so a job stopped and started again reports the same.
    """
    noted = f"{stored.root}/backfill_sources"
    schema = "coin_id string, date date, source string"
    if not tables.exists(spark, f"{noted}/_SUCCESS"):
        known = loading.read_daily(spark, stored).select(*KEYS, F.lit("stored").alias("source")).unionByName(
            valid_rows(landing, currency).select(*KEYS, F.lit("landed").alias("source")))
        first = known.groupBy(*KEYS).agg(F.max("source").alias("source"))          # "stored" comes after "landed"
        pairs = backfill_ops.date_spine(requests).select(*KEYS).distinct()
        tables.overwrite_table(pairs.join(first, KEYS, "left"), noted)
    loading.load_batch(spark, stored, landing, loading.batch_label(landing), currency)
    run_backfill(spark, requests, transport, stored, load=True, currency=currency, strict=strict)
    fetched = _log(spark, stored).where("status = 200").select(*KEYS, F.lit("fetched").alias("fetched")).distinct()
    prices = loading.read_daily(spark, stored).select(*KEYS, "price")
    return (spark.read.schema(schema).parquet(noted).join(fetched, KEYS, "left").join(prices, KEYS, "left")
            .select(*KEYS, F.coalesce("source", "fetched", F.lit("failed")).alias("source"), "price"))
