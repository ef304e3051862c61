"""Readers and writers for the stored tables.

Readers always pass the declared schema, so a scan never infers types and
Catalyst can push date bounds and column pruning into the Parquet reader.
Writers append or overwrite by partition; they never delete paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quotebook.sources.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan table ``name`` from ``tables_dir`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Scan a Parquet table at ``path`` with a declared schema, columns in declared order.

    Partition columns (taken from folder names) would otherwise come last.
    """
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def create_table(spark: SparkSession, path: str, schema: T.StructType,
                 partition_by: list[str] | None = None) -> None:
    """Create an empty Parquet table at ``path`` if none is there.

    An empty write still leaves Parquet footers with the schema, so the table
    reads back with its columns before any row arrives.
    """
    if exists(spark, path):
        return
    empty = spark.createDataFrame(spark.sparkContext.emptyRDD(), schema)
    writer = empty.write.mode("ignore")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def clustered(df: DataFrame, partition_by: list[str] | None) -> DataFrame:
    """Group rows by their output partition before a partitioned write.

    The rebalance hint asks adaptive execution for a shuffle on the partition
    columns whose output it coalesces when small and splits when skewed, so
    each table partition gets a few files of sensible size instead of one
    file per writing task.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def append_rows(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append ``df`` to the Parquet table at ``path``; earlier rows stay."""
    writer = clustered(df, partition_by).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str],
                         cluster: bool = True) -> None:
    """Replace only the partitions of ``path`` that ``df`` has rows for.

    ``df`` must not be computed from ``path`` itself; cut its lineage first
    (see :func:`quotebook.operators.common.materialize`).  Pass
    ``cluster=False`` when the partition value is one constant per write (a
    batch id): clustering on it would funnel the batch into one task.
    """
    (clustered(df, partition_by if cluster else None).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by)
       .parquet(path))


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the whole table at ``path`` with ``df`` (lineage already cut)."""
    writer = clustered(df, partition_by).write.mode("overwrite") \
        .option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at ``path``."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def save_bucketed(df: DataFrame, table: str, path: str, buckets: int,
                  bucket_by: str = "coin_id", sort_by: str = "date",
                  partition_by: list[str] | None = None, mode: str = "append") -> None:
    """Store ``df`` as a catalog table at ``path``, bucketed by ``bucket_by``.

    Operators that partition by the bucket column (every per-coin window and
    aggregate) then read it without a shuffle: the bucketed scan already
    delivers each coin's rows to one task.  ``buckets`` should give buckets
    of a few hundred megabytes.
    """
    writer = df.write.mode(mode).option("path", path).bucketBy(buckets, bucket_by) \
        .sortBy(bucket_by, sort_by)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)
