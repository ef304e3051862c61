"""Physical plans keep the shape the operators are designed for."""

from __future__ import annotations

import re

import pytest

from quotebook.plans import reports


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def panel_exchanges(plan: str) -> int:
    """Shuffles fed by the daily table's scan (not the small calendar's)."""
    return sum(1 for line in plan.splitlines()
               if "Exchange hashpartitioning" in line and "coin_id" in line)


@pytest.fixture(scope="module")
def adaptive_off(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.mark.parametrize("job", [reports.rebound_report, reports.feature_table,
                                 reports.risk_level, reports.lag_features,
                                 reports.rolling_price_stats])
def test_panel_is_shuffled_once_without_python(adaptive_off, sf001, job):
    plan = executed_plan(job(adaptive_off, sf001))
    assert panel_exchanges(plan) == 1, plan
    assert not re.search(r"ArrowEvalPython|BatchEvalPython|FlatMapGroupsInPandas|MapInPandas",
                         plan)


@pytest.mark.parametrize("job", [reports.rebound_report, reports.feature_table,
                                 reports.daily_price_changes, reports.gap_report,
                                 reports.model_training_set])
def test_every_window_is_partitioned(adaptive_off, sf001, job):
    plan = executed_plan(job(adaptive_off, sf001))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows
    for line in windows:
        assert "windowspecdefinition(coin_id" in line, line


def test_report_range_reaches_the_scan(adaptive_off, sf001):
    plan = executed_plan(reports.rebound_report(adaptive_off, sf001))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "GreaterThanOrEqual(date,2022-01-01)" in scan
    assert "LessThanOrEqual(date,2022-04-14)" in scan


def test_only_needed_columns_are_read(adaptive_off, sf001):
    plan = executed_plan(reports.risk_level(adaptive_off, sf001))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "response" not in scan


def test_latest_values_need_no_sort(adaptive_off, sf001):
    for report in [reports.latest_row_per_coin, reports.latest_market_cap]:
        assert "Sort" not in executed_plan(report(adaptive_off, sf001))


def test_fit_and_forecast_share_one_pass_over_the_panel(adaptive_off, sf001):
    for job in [reports.linear_predict, reports.forecast_vs_actual, reports.forecast_backtest]:
        plan = executed_plan(job(adaptive_off, sf001))
        assert panel_exchanges(plan) == 1 and plan.count("Window [") <= 2, plan
        assert plan.count("coin_raw.parquet") == 1


def test_missing_snapshots_scan_the_landing_once(adaptive_off, sf001):
    assert executed_plan(reports.missing_snapshots(adaptive_off, sf001)).count("snapshot_landing.parquet") == 1


def test_landing_audits_use_partial_aggregation(adaptive_off, sf001):
    plan = executed_plan(reports.landing_conflicts(adaptive_off, sf001))
    assert "partial_" in plan and "Window [" not in plan


def test_bucketed_daily_table_needs_no_shuffle(adaptive_off, sf001, work_dir):
    from pyspark.sql import functions as F

    from quotebook.operators import rebound, risk
    from quotebook.sources.tables import read_table, save_bucketed

    raw = read_table(adaptive_off, sf001, "coin_raw").withColumn(
        "year_month", F.trunc("date", "month"))
    save_bucketed(raw, "coin_raw_by_coin", f"{work_dir}/coin_raw_by_coin", buckets=8,
                  partition_by=["year_month"])
    stored = adaptive_off.table("coin_raw_by_coin")
    for df in [risk.risk_level(stored),
               rebound.rebound_report(stored, "2022-01-01", "2022-04-14")]:
        assert panel_exchanges(executed_plan(df)) == 0
    expected = sorted(map(tuple, risk.risk_level(read_table(adaptive_off, sf001,
                                                             "coin_raw")).collect()))
    assert sorted(map(tuple, risk.risk_level(stored).collect())) == expected
    adaptive_off.sql("DROP TABLE coin_raw_by_coin")


def test_load_reads_only_the_batch_months(adaptive_off, sf0001, work_dir):
    from pyspark.sql import functions as F

    from quotebook.operators import landing
    from quotebook.plans import loading
    from quotebook.plans.loading import StoredTables
    from quotebook.sources.tables import read_table

    stored = StoredTables(work_dir)
    loading.seed_tables(adaptive_off, stored, read_table(adaptive_off, sf0001, "coin_raw"), None)
    batch = read_table(adaptive_off, sf0001, "snapshot_landing").where(
        F.col("date") >= "2023-06-01")
    months = loading.batch_months(batch)
    daily = loading.read_daily(adaptive_off, stored).where(F.col("year_month").isin(months))
    adaptive_off.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        plan = executed_plan(landing.insert_if_absent(batch, daily))
    finally:
        adaptive_off.conf.unset("spark.sql.maxMetadataStringLength")
    daily_scan = next(line for line in plan.splitlines()
                      if "FileScan parquet" in line and "year_month" in line)
    partition_filters = daily_scan.split("PartitionFilters: [")[1].split("]")[0]
    assert "year_month" in partition_filters and str(months[0]) in partition_filters
