"""Structured Streaming over the landing folder.

The landing is read as a file stream: each new file is processed once, and
the checkpoint records which files are done.  No watermark is used, because
a backfilled day may arrive months late and must still load.

The loaders keep their state in the stored tables, not in the stream: each
micro-batch runs the same idempotent steps as the batch load (append new
days, refresh the touched months, quarantine rejects under the batch's id).
A micro-batch that is re-run after a failure or restart therefore leaves the
tables as one run would.  Only the landing-quality counts use streaming
state: a small per-month aggregate kept in the checkpoint.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quotebook.functions.dates import month_start
from quotebook.functions.json_fields import PRICE, market_data, measure
from quotebook.operators import landing as landing_ops
from quotebook.operators.common import staged
from quotebook.plans import loading
from quotebook.plans.loading import StoredTables
from quotebook.sources import tables
from quotebook.sources.landing import latest_documents
from quotebook.sources.schemas import LANDED_DOCUMENT

LATEST_SCHEMA = T.StructType([*LANDED_DOCUMENT.fields, T.StructField("year_month", T.DateType())])


def _label(checkpoint: str, batch_id: int) -> int:
    """A micro-batch's label: the same when it is replayed, another for another checkpoint's batch."""
    return int.from_bytes(hashlib.sha256(f"{checkpoint}#{batch_id}".encode()).digest()[:8]) >> 1


def _start(stream: DataFrame, name: str, checkpoint: str, batch_fn,
           available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    writer = (stream.writeStream.queryName(name)
                    .option("checkpointLocation", checkpoint)
                    .foreachBatch(batch_fn))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_ingest(landing: DataFrame, stored: StoredTables, checkpoint: str,
                 currency: str = "usd", available_now: bool = True,
                 processing_time: str | None = None) -> StreamingQuery:
    """Load each micro-batch of landed rows into the stored tables.

    Per batch: append the first valid landing of every unstored key to the
    daily table, replace the monthly rows of every coin-month the batch
    touched, and quarantine its unloadable rows under the batch id.  The
    caller must run one loader per set of tables at a time.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        loading.load_batch(batch.sparkSession, stored, batch, _label(checkpoint, batch_id), currency)

    return _start(landing, "ingest", checkpoint, load, available_now, processing_time)


def start_rejects(landing: DataFrame, stored: StoredTables, checkpoint: str,
                  currency: str = "usd", available_now: bool = True) -> StreamingQuery:
    """Quarantine each micro-batch's unloadable rows under its batch id."""

    def quarantine(batch: DataFrame, batch_id: int) -> None:
        loading.quarantine_rejects(stored, batch, _label(checkpoint, batch_id), currency)

    return _start(landing, "load-rejects", checkpoint, quarantine, available_now)


def start_quality_summary(landing: DataFrame, summary_path: str, checkpoint: str,
                          currency: str = "usd", available_now: bool = True) -> StreamingQuery:
    """Keep per-month counts of valid and rejected landed rows in ``summary_path``.

    The counts are a streaming aggregate (state in the checkpoint, one row
    per month); after each batch the whole, small result replaces the table.
    """
    reason = landing_ops.reject_reason(measure(market_data(F.col("response"), currency), PRICE, currency))
    counts = (landing.select(month_start("date").alias("year_month"), reason.alias("reason"))
                     .groupBy("year_month").agg(
                         F.count(F.lit(1)).alias("n_rows"),
                         F.count_if(F.col("reason").isNull()).alias("n_valid"),
                         F.count_if(F.col("reason") == landing_ops.NULL_KEY).alias("n_null_key"),
                         F.count_if(F.col("reason") == landing_ops.FETCH_FAILED)
                          .alias("n_fetch_failed"),
                         F.count_if(F.col("reason") == landing_ops.NO_PRICE).alias("n_no_price")))

    def replace(batch: DataFrame, batch_id: int) -> None:
        tables.overwrite_table(batch, summary_path)

    writer = (counts.writeStream.queryName("landing-quality").outputMode("complete")
                    .option("checkpointLocation", checkpoint).foreachBatch(replace))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_latest_snapshot(landing: DataFrame, latest_path: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Append each micro-batch's latest status-200 landing per coin and day to ``latest_path``.

    Stored documents are not rewritten: :func:`read_latest` picks the winner
    among the batches, which also makes a replayed batch harmless.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        rows = landing_ops.latest_landed(batch).withColumn("year_month", month_start("date"))
        tables.append_rows(rows, latest_path, loading.MONTH_PARTITION)

    return _start(landing, "latest-snapshot", checkpoint, add, available_now)


def create_latest_table(spark: SparkSession, latest_path: str) -> None:
    """Create the empty latest-snapshot table, partitioned by month."""
    tables.create_table(spark, latest_path, LATEST_SCHEMA, loading.MONTH_PARTITION)


def read_latest(spark: SparkSession, latest_path: str) -> DataFrame:
    """The latest status-200 document of every coin and day."""
    return latest_documents(tables.read_parquet(spark, latest_path, LATEST_SCHEMA))


def compact_latest(spark: SparkSession, latest_path: str, months: list) -> None:
    """Drop the overtaken documents of the given months.  Run it while no stream writes the table."""
    if not months:
        return
    rows = tables.read_parquet(spark, latest_path, LATEST_SCHEMA).where(F.col("year_month").isin(months))
    with staged(latest_documents(rows).withColumn("year_month", month_start("date")), "latest-rows") as saved:
        tables.overwrite_partitions(saved, latest_path, loading.MONTH_PARTITION)
