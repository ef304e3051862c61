"""Price models that are kept current by the daily load."""

from __future__ import annotations

from pyspark.sql import functions as F

from quotebook.operators.forecast import coming_days
from quotebook.plans import loading, maintenance
from tests.compare import assert_same_rows


def stored_models(spark, stored):
    return [tuple(r) for r in loading.read_models(spark, stored).collect()]


def test_models_follow_the_load(spark, sf0001, work_dir):
    """Two loads in arrival order store the models of one load; the second fits the changed coins only."""
    root = f"{work_dir}/at-once"
    at_once = [tuple(r) for r in maintenance.model_refresh_job(spark, sf0001, work_root=root).collect()]
    one = loading.StoredTables(root)
    calendar = spark.read.parquet(f"{sf0001}/holiday_calendar.parquet")

    # The forecast is the first day of a forecast made from the whole daily table.
    ahead = coming_days(loading.read_daily(spark, one), calendar, 1).select("coin_id", F.date_sub("date", 1), "pred")
    assert_same_rows([(r[0], r[1], r[4]) for r in at_once], [tuple(r) for r in ahead.collect()], 7)

    # Nothing changes when the landing is replayed.
    before = stored_models(spark, one)
    assert loading.refresh_models(spark, one, calendar) == 0
    maintenance.model_refresh_job(spark, sf0001, work_root=root)
    assert_same_rows(stored_models(spark, one), before, 17)

    two = loading.StoredTables(f"{work_dir}/in-parts")
    loading.seed_tables(spark, two, spark.read.parquet(f"{sf0001}/coin_raw.parquet"), None)
    landing = spark.read.parquet(f"{sf0001}/snapshot_landing.parquet")
    middle = landing.approxQuantile("arrival_seq", [0.97], 0)[0]
    fitted = []
    for label, part in enumerate([landing.where(F.col("arrival_seq") <= middle), landing.where(F.col("arrival_seq") > middle)]):
        loading.load_batch(spark, two, part, label)
        fitted.append(loading.refresh_models(spark, two, calendar))
    assert 0 < fitted[1] <= fitted[0]
    assert_same_rows(stored_models(spark, two), before, 9)


def test_coins_with_few_days_have_no_model(spark, work_dir):
    stored = loading.StoredTables(work_dir)
    days = spark.range(15).select(F.lit("new").alias("coin_id"), F.date_add(F.lit("2022-01-01").cast("date"), F.col("id").cast("int")).alias("date"),
                                  F.col("id").cast("double").alias("price"), F.lit(None).cast("string").alias("response"))
    loading.seed_tables(spark, stored, days, None)
    calendar = spark.createDataFrame([], "country string, date date, holiday_name string")
    assert loading.refresh_models(spark, stored, calendar) == 1
    assert [(r.n_days, r.pred) for r in loading.read_models(spark, stored).collect()] == [(15, None)]
    assert loading.refresh_models(spark, stored, calendar) == 0
