"""The landing folder: raw vendor documents appended by day, read back by schema.

Documents are appended as JSON lines under ``date=YYYY-MM-DD`` folders; a
landing never rewrites earlier files, so a file stream over the folder sees
each file once.  Reading back keeps, per coin and day, the landing with the
highest ``arrival_seq`` (ties: the greatest document text), which is what a
"last write wins" file per coin and day would hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotebook.sources.schemas import LANDED_DOCUMENT, SNAPSHOT_LANDING

LANDING_FORMAT = "json"
# Landing times keep their microseconds in text formats.
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def land_documents(fetched: DataFrame, landing_dir: str, fmt: str = LANDING_FORMAT) -> None:
    """Append status-200 documents with both keys set to the landing folder, by day.

    Rows keep the landing columns (status, landing time), so the folder is
    also a source for the streaming loaders (:func:`landing_stream`).
    """
    ok = (F.col("status") == 200) & F.col("coin_id").isNotNull() & F.col("date").isNotNull()
    rows = fetched.where(ok).select(*SNAPSHOT_LANDING.fieldNames())
    rows.hint("rebalance", "date").write.mode("append").partitionBy("date") \
        .option("timestampFormat", TIME_FORMAT).format(fmt).save(landing_dir)


def read_landed(spark: SparkSession, landing_dir: str, fmt: str = LANDING_FORMAT) -> DataFrame:
    """Every landed document, with the declared schema (the day comes from the folder)."""
    return (spark.read.schema(SNAPSHOT_LANDING).format(fmt)
                 .option("timestampFormat", TIME_FORMAT).load(landing_dir)
                 .select(*LANDED_DOCUMENT.fieldNames()))


def latest_documents(landed: DataFrame) -> DataFrame:
    """One row per coin and day: the highest ``arrival_seq``, ties by greatest document."""
    pick = F.max(F.struct("arrival_seq", "response")).alias("_last")
    return (landed.groupBy("coin_id", "date").agg(pick)
                  .select("coin_id", "date", "_last.response", "_last.arrival_seq"))


def landing_stream(spark: SparkSession, path: str, fmt: str = LANDING_FORMAT,
                   max_files_per_trigger: int | None = None,
                   schema=SNAPSHOT_LANDING) -> DataFrame:
    """Landed snapshot rows as a file stream: each new file is read once, in arrival order."""
    reader = (spark.readStream.schema(schema).format(fmt).option("latestFirst", "false")
              .option("timestampFormat", TIME_FORMAT))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)
