"""Daily market-price series on Spark.

The package turns vendor snapshots of coin prices into a duplicate-free daily
table with maintained monthly extremes, and runs the reports, features and
per-coin forecasts built on it.  Every operator is a plain
``DataFrame -> DataFrame`` function over declared schemas:

* ``quotebook.functions``  column expressions (JSON fields, dates, labels)
* ``quotebook.operators``  panel operators (windows, aggregates, joins, models)
* ``quotebook.sources``    table schemas, readers, writers and the vendor fetch
* ``quotebook.plans``      runnable jobs, one per report or maintenance task
* ``quotebook.streaming``  Structured Streaming loaders over the landing folder
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
