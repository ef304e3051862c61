"""Running SQL over stored tables, with declared result types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def run_sql(spark: SparkSession, query: str, views: dict[str, DataFrame],
            schema: T.StructType | None = None) -> DataFrame:
    """Run ``query`` with each DataFrame in ``views`` visible under its name.

    With ``schema``, the result is cast to the declared names and types, so
    an empty result still carries its columns.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    result = spark.sql(query)
    if schema is None:
        return result
    return result.select(*[F.col(c).cast(f.dataType).alias(f.name)
                           for c, f in zip(result.columns, schema.fields)])


def read_jdbc(spark: SparkSession, url: str, table_or_query: str,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Scan a table or query of an outside database over JDBC."""
    reader = spark.read.format("jdbc").option("url", url)
    if table_or_query.lstrip().lower().startswith("select"):
        reader = reader.option("query", table_or_query)
    else:
        reader = reader.option("dbtable", table_or_query)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               properties: dict[str, str] | None = None) -> None:
    """Write a frame to a table of an outside database over JDBC (appending by default)."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode(mode)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
