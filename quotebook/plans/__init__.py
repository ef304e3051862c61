"""Runnable jobs.

* ``reports``      read-only reports, features and models over a folder of tables
* ``report_sql``   the expected result of each report as DuckDB SQL
* ``loading``      the stored tables and the idempotent batch load
* ``maintenance``  table-writing jobs: daily load, monthly upkeep, landing, sinks
* ``backfill``     expand requests, fetch, land, optionally load
* ``streams``      the streaming loaders run over a landing folder
"""
