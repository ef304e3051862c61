"""Streaming loaders: any micro-batching, and a stop and restart, give the batch result."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from quotebook.plans import report_sql as sql
from quotebook.plans import streams
from quotebook.sources.tables import append_rows
from quotebook.streaming import loader
from tests.compare import assert_same_rows, duckdb_rows

PARTS = 4


def split_landing(tables_dir: str, folder: str) -> list[str]:
    """Write the landing rows to PARTS files by arrival order; return their paths."""
    src = f"{tables_dir}/snapshot_landing.parquet"
    con = duckdb.connect()
    bounds = con.execute(
        f"SELECT quantile_disc(arrival_seq, [{', '.join(str(i / PARTS) for i in range(1, PARTS))}])"
        f" FROM read_parquet('{src}')").fetchone()[0]
    edges = [None, *bounds, None]
    paths = []
    for i in range(PARTS):
        lo, hi = edges[i], edges[i + 1]
        cond = " AND ".join([c for c in [f"arrival_seq > {lo}" if lo is not None else "",
                                         f"arrival_seq <= {hi}" if hi is not None else ""] if c])
        path = f"{folder}/staged/part-{i}.parquet"
        paths.append(path)
        con.execute(f"COPY (SELECT * FROM read_parquet('{src}') WHERE {cond or 'true'}) "
                    f"TO '{path}' (FORMAT parquet)")
    return paths


def staged(tables_dir: str, work_dir: str) -> tuple[str, list[str]]:
    os.makedirs(f"{work_dir}/staged")
    paths = split_landing(tables_dir, work_dir)
    landing = f"{work_dir}/landing"
    os.makedirs(landing)
    return landing, paths


def release(paths: list[str], landing: str) -> None:
    for path in paths:
        os.replace(path, f"{landing}/{os.path.basename(path)}")


STREAM_CASES = {
    "ingest": (streams.stream_ingest, sql.DAILY_LOAD_JOB_SQL),
    "monthly": (streams.stream_monthly_rollup, sql.MONTHLY_ROLLUP_UPSERT_SQL),
    "rejects": (streams.stream_load_rejects, sql.LOAD_REJECTS_SQL),
    "quality": (streams.stream_landing_quality_summary, sql.LANDING_QUALITY_SUMMARY_SQL),
    "sizes": (streams.stream_daily_load_job, sql.STREAM_DAILY_LOAD_JOB_SQL),
    "latest": (streams.stream_latest_snapshot, sql.LAND_SNAPSHOTS_SQL),
}


@pytest.mark.parametrize("name", sorted(STREAM_CASES))
def test_stream_with_restart_equals_batch(spark, request, work_dir, name):
    odd = request.getfixturevalue("odd")
    job, query = STREAM_CASES[name]
    landing, paths = staged(odd, work_dir)
    root = f"{work_dir}/tables"
    release(paths[:2], landing)
    job(spark, odd, work_root=root, landing_dir=landing, max_files_per_trigger=1,
        landing_format="parquet")
    release(paths[2:], landing)
    result = job(spark, odd, work_root=root, landing_dir=landing, max_files_per_trigger=1,
                 landing_format="parquet")
    cols, expected = duckdb_rows(odd, query)
    assert result.columns == cols
    assert_same_rows([tuple(r) for r in result.collect()], expected)


def test_compaction_keeps_the_latest_documents(spark, work_dir):
    def landed(seq, response):
        return spark.createDataFrame([("a", dt.date(2022, 1, 1), response, seq, dt.date(2022, 1, 1))], loader.LATEST_SCHEMA)

    path = f"{work_dir}/latest"
    for row in [landed(2, "new"), landed(1, "old"), landed(2, "new")]:
        append_rows(row, path, ["year_month"])
    before = loader.read_latest(spark, path).collect()
    loader.compact_latest(spark, path, [dt.date(2022, 1, 1)])
    assert [r.response for r in before] == ["new"] == [r.response for r in spark.read.parquet(path).collect()]
    assert loader.read_latest(spark, path).collect() == before


def test_stream_replay_of_processed_files_changes_nothing(spark, odd, work_dir):
    landing, paths = staged(odd, work_dir)
    root = f"{work_dir}/tables"
    release(paths, landing)
    first = streams.stream_ingest(spark, odd, work_root=root, landing_dir=landing,
                                  landing_format="parquet").collect()
    again = streams.stream_ingest(spark, odd, work_root=root, landing_dir=landing,
                                  landing_format="parquet").collect()
    assert_same_rows([tuple(r) for r in first], [tuple(r) for r in again])


def test_backfill_lands_a_folder_the_stream_loads(spark, sf0001, work_dir):
    """Fetch with a stand-in vendor, land the documents, stream the landing folder in."""
    import datetime as dt
    import json

    from quotebook.plans import loading
    from quotebook.plans.backfill import run_backfill
    from quotebook.plans.loading import StoredTables

    def vendor(url: str):
        # Made-up answer for the test: every coin costs 5.0 on every day.
        return 200, json.dumps({"market_data": {"current_price": {"usd": 5.0}}})

    requests = spark.createDataFrame(
        [(1, "newcoin", None, "2024-02-27", "2024-03-02", dt.datetime(2024, 3, 3))],
        "request_id long, coin_id string, date string, start_date string, end_date string, "
        "requested_at timestamp")
    fetched_into = StoredTables(f"{work_dir}/fetch")
    run_backfill(spark, requests, vendor, fetched_into, partitions=2, arrival_seq=7)
    daily = streams.stream_ingest(spark, sf0001, work_root=f"{work_dir}/tables",
                                  landing_dir=fetched_into.landing)
    added = daily.where("coin_id = 'newcoin'").collect()
    assert sorted(str(r.date) for r in added) == ["2024-02-27", "2024-02-28", "2024-02-29",
                                                  "2024-03-01", "2024-03-02"]
    assert {r.price for r in added} == {5.0}
    monthly = loading.read_monthly(spark, StoredTables(f"{work_dir}/tables"))
    months = {str(r.year_month) for r in monthly.where("coin_id = 'newcoin'").collect()}
    assert months == {"2024-02-01", "2024-03-01"}
