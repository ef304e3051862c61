"""Each report job returns what its expected-result SQL states, on two table folders.

``sf0.01`` is regular data; ``odd`` repeats rows and keys and adds NULLs.
"""

from __future__ import annotations

import pytest

from quotebook.plans import report_sql as sql
from quotebook.plans import reports
from tests.compare import assert_same_rows, duckdb_rows

CASES = {
    "rebound_report": (reports.rebound_report, sql.REBOUND_REPORT_SQL),
    "rebound_events": (reports.rebound_events, sql.REBOUND_EVENTS_SQL),
    "monthly_avg_price": (reports.monthly_avg_price, sql.MONTHLY_AVG_PRICE_SQL),
    "monthly_min_max": (reports.monthly_min_max, sql.MONTHLY_MIN_MAX_SQL),
    "monthly_summary": (reports.monthly_summary, sql.MONTHLY_SUMMARY_SQL),
    "monthly_table_audit": (reports.monthly_table_audit, sql.MONTHLY_TABLE_AUDIT_SQL),
    "latest_market_cap": (reports.latest_market_cap, sql.LATEST_MARKET_CAP_SQL),
    "latest_row_per_coin": (reports.latest_row_per_coin, sql.LATEST_ROW_PER_COIN_SQL),
    "risk_level": (reports.risk_level, sql.RISK_LEVEL_SQL),
    "max_drawdown": (reports.max_drawdown, sql.MAX_DRAWDOWN_SQL),
    "two_step_price_ratio": (reports.two_step_price_ratio, sql.TWO_STEP_PRICE_RATIO_SQL),
    "daily_price_changes": (reports.daily_price_changes, sql.DAILY_PRICE_CHANGES_SQL),
    "gap_report": (reports.gap_report, sql.GAP_REPORT_SQL),
    "coin_coverage": (reports.coin_coverage, sql.COIN_COVERAGE_SQL),
    "extract_market_fields": (reports.extract_market_fields, sql.EXTRACT_MARKET_FIELDS_SQL),
    "feature_table": (reports.feature_table, sql.FEATURE_TABLE_SQL),
    "lag_features": (reports.lag_features, sql.LAG_FEATURES_SQL),
    "rolling_price_stats": (reports.rolling_price_stats, sql.ROLLING_PRICE_STATS_SQL),
    "calendar_features": (reports.calendar_features, sql.CALENDAR_FEATURES_SQL),
    "holiday_flags": (reports.holiday_flags, sql.HOLIDAY_FLAGS_SQL),
    "holiday_calendar_clean": (reports.holiday_calendar_clean, sql.HOLIDAY_CALENDAR_CLEAN_SQL),
    "model_training_set": (reports.model_training_set, sql.MODEL_TRAINING_SET_SQL),
    "snapshot_to_row": (reports.snapshot_to_row, sql.SNAPSHOT_TO_ROW_SQL),
    "load_rejects": (reports.load_rejects, sql.LOAD_REJECTS_SQL),
    "landing_quality_summary": (reports.landing_quality_summary,
                                sql.LANDING_QUALITY_SUMMARY_SQL),
    "landing_repeat_stats": (reports.landing_repeat_stats, sql.LANDING_REPEAT_STATS_SQL),
    "landing_conflicts": (reports.landing_conflicts, sql.LANDING_CONFLICTS_SQL),
    "late_arrivals": (reports.late_arrivals, sql.LATE_ARRIVALS_SQL),
    "fetch_failure_summary": (reports.fetch_failure_summary, sql.FETCH_FAILURE_SUMMARY_SQL),
    "stored_vs_landed_diff": (reports.stored_vs_landed_diff, sql.STORED_VS_LANDED_DIFF_SQL),
    "insert_if_absent": (reports.insert_if_absent, sql.INSERT_IF_ABSENT_SQL),
    "backfill_date_spine": (reports.backfill_date_spine, sql.BACKFILL_DATE_SPINE_SQL),
    "backfill_request_rejects": (reports.backfill_request_rejects,
                                 sql.BACKFILL_REQUEST_REJECTS_SQL),
    "history_request_plan": (reports.history_request_plan, sql.HISTORY_REQUEST_PLAN_SQL),
    "backfill_progress": (reports.backfill_progress, sql.BACKFILL_PROGRESS_SQL),
    "price_versions": (reports.price_versions, sql.PRICE_VERSIONS_SQL),
    "market_overview": (reports.market_overview, sql.MARKET_OVERVIEW_SQL),
    "missing_snapshots": (reports.missing_snapshots, sql.MISSING_SNAPSHOTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_expected_sql(spark, request, folder, name):
    tables_dir = request.getfixturevalue(folder)
    job, query = CASES[name]
    result = job(spark, tables_dir)
    cols, expected = duckdb_rows(tables_dir, query)
    assert result.columns == cols
    assert_same_rows([tuple(r) for r in result.collect()], expected)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_distinct_coins_within_five_percent(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    got = {r.year_month: r.n_coins
           for r in reports.approx_distinct_coins_per_month(spark, tables_dir).collect()}
    _, rows = duckdb_rows(tables_dir, sql.APPROX_DISTINCT_COINS_PER_MONTH_SQL)
    exact = dict(rows)
    assert got.keys() == exact.keys()
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n
