"""The table-writing jobs leave what their expected-result SQL states, read back from storage."""

from __future__ import annotations

import pytest

from quotebook.functions.dates import month_start
from quotebook.operators.landing import stored_vs_landed
from quotebook.operators.monthly import monthly_table_audit
from quotebook.plans import loading, maintenance
from quotebook.plans import report_sql as sql
from quotebook.sources.tables import read_table
from tests.compare import assert_same_rows, duckdb_rows

CASES = {
    "daily_load_job": (maintenance.daily_load_job, sql.DAILY_LOAD_JOB_SQL),
    "price_restatement_job": (maintenance.price_restatement_job, sql.PRICE_RESTATEMENT_JOB_SQL),
    "insert_if_absent": (maintenance.insert_if_absent, sql.INSERT_IF_ABSENT_SQL),
    "monthly_rollup_upsert": (maintenance.monthly_rollup_upsert, sql.MONTHLY_ROLLUP_UPSERT_SQL),
    "monthly_rollup_rebuild": (maintenance.monthly_rollup_rebuild,
                               sql.MONTHLY_ROLLUP_REBUILD_SQL),
    "delete_by_key": (maintenance.delete_by_key, sql.DELETE_BY_KEY_SQL),
    "table_append_sink": (maintenance.table_append_sink, sql.TABLE_APPEND_SINK_SQL),
    "sql_query_source": (maintenance.sql_query_source, sql.SQL_QUERY_SOURCE_SQL),
    "land_snapshots": (maintenance.land_snapshots, sql.LAND_SNAPSHOTS_SQL),
    "load_rejects": (maintenance.load_rejects_table, sql.LOAD_REJECTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_writing_job_matches_expected_sql(spark, request, folder, name):
    tables_dir = request.getfixturevalue(folder)
    job, query = CASES[name]
    result = job(spark, tables_dir)
    cols, expected = duckdb_rows(tables_dir, query)
    assert result.columns == cols
    assert_same_rows([tuple(r) for r in result.collect()], expected)


def test_empty_query_result_keeps_typed_columns(spark, sf001):
    empty = maintenance.sql_query_source(
        spark, sf001, "select coin_id, date, price from coin_raw where false")
    assert empty.count() == 0
    assert empty.schema.simpleString() == "struct<coin_id:string,date:date,price:double>"


def test_restatement_settles_all_differences_and_survives_a_failed_write(spark, sf0001, work_dir, monkeypatch):
    stored = loading.StoredTables(work_dir)
    given, landed = read_table(spark, sf0001, "coin_raw"), read_table(spark, sf0001, "snapshot_landing")
    loading.seed_tables(spark, stored, given, read_table(spark, sf0001, "coin_aggregated"))

    def fail(*args, **kwargs):
        raise OSError("made up for the test")

    for step in ["overwrite_partitions", "append_rows"]:
        with monkeypatch.context() as broken:
            broken.setattr(loading.tables, step, fail)
            with pytest.raises(OSError):
                loading.restate_prices(spark, stored, landed, 7)
        assert loading.read_daily(spark, stored).count() == given.count()
    n_restated = loading.restate_prices(spark, stored, landed, 7).count()
    log = spark.read.parquet(stored.restatements)
    assert n_restated == log.count() == log.select("coin_id", "date").distinct().count() > 0
    old = log.select("coin_id", "date", "old_price", "old_response")
    assert old.exceptAll(given.select("coin_id", "date", "price", "response")).count() == 0
    assert stored_vs_landed(loading.read_daily(spark, stored), landed).count() == 0
    touched = log.select("coin_id", month_start("date").alias("year_month")).distinct()
    audit = monthly_table_audit(loading.read_daily(spark, stored), loading.read_monthly(spark, stored))
    assert audit.join(touched, ["coin_id", "year_month"]).count() == 0
    assert loading.restate_prices(spark, stored, landed, 7).count() == 0
    assert spark.read.parquet(stored.restatements).count() == n_restated
