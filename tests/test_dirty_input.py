"""Dirty documents and dates, tables stored as folders, and writes that fail.  All documents are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quotebook.functions.dates import strict_date
from quotebook.functions.json_fields import json_market_cap, json_price, json_volume
from quotebook.functions.labels import price_label
from quotebook.operators.common import staged
from quotebook.plans import loading, maintenance, streams
from quotebook.sources.landing import land_documents, read_landed
from quotebook.sources.schemas import COIN_RAW, SNAPSHOT_LANDING
from tests.compare import assert_same_rows


@pytest.mark.parametrize("field, read", [("current_price", json_price), ("market_cap", json_market_cap), ("total_volume", json_volume)])
def test_only_the_asked_currency_counts(spark, field, read):
    good = f'{{"market_data": {{"{field}": {{"eur": "n/a", "usd": 1.5}}}}}}'
    cases = {good: 1.5, good + " \n": 1.5, good.replace('"', "'"): None, good + " x": None, good[:-1]: None,
             good + " {}": None, good + "}": None, good + ", {}": None, good + "]": None,
             good.replace("1.5", '"n/a"'): None, "[]": None}
    rows = spark.createDataFrame([(i, text) for i, text in enumerate(cases)], "i int, response string")
    assert [r[0] for r in rows.orderBy("i").select(read("response")).collect()] == list(cases.values())


def test_a_date_ends_where_its_text_ends(spark):
    rows = spark.createDataFrame([("2021-03-07\n",), ("2021-3-7",)], "d string")
    assert [r[0] for r in rows.select(strict_date(F.col("d"))).collect()] == [None, dt.date(2021, 3, 7)]


def test_labels_of_large_prices(spark):
    prices = [123456789012345.67, 98765432109876.54, 90071992547409.93]
    rows = spark.createDataFrame([(p,) for p in prices], "p double")
    assert [r[0] for r in rows.select(price_label("p")).collect()] == [f"$ {round(p, 2)!r}" for p in prices]


def test_landing_times_keep_microseconds(spark, work_dir):
    at = dt.datetime(2021, 3, 7, 1, 2, 3, 123456)
    rows = spark.createDataFrame([("a", dt.date(2021, 3, 7), "{}", 5, 200, at)], SNAPSHOT_LANDING)
    land_documents(rows, f"{work_dir}/landing")
    saved = spark.read.schema(SNAPSHOT_LANDING).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(f"{work_dir}/landing")
    assert saved.first().landed_at == at and read_landed(spark, f"{work_dir}/landing").count() == 1


def test_streams_read_a_landing_of_part_files(spark, sf0001, work_dir):
    for name in ("coin_raw", "coin_aggregated"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{work_dir}/{name}.parquet")
    spark.read.parquet(f"{sf0001}/snapshot_landing.parquet").repartition(3).write.parquet(f"{work_dir}/snapshot_landing.parquet")
    rejects = streams.stream_load_rejects(spark, work_dir)
    assert rejects.count() == maintenance.load_rejects_table(spark, sf0001).count() > 0
    assert_same_rows([tuple(r) for r in streams.stream_ingest(spark, work_dir).collect()],
                     [tuple(r) for r in maintenance.daily_load_job(spark, sf0001).collect()])


def test_files_read_in_any_order_load_the_first_landing(spark, sf0001, work_dir):
    """Every file holds landings of all times, latest first, and the stream stops after the first file."""
    landing = spark.read.parquet(f"{sf0001}/snapshot_landing.parquet")
    landing.withColumn("part", F.pmod(F.xxhash64("arrival_seq"), F.lit(4))).repartition(4, "part").drop("part") \
           .write.parquet(f"{work_dir}/landing")
    landing.where("arrival_seq % 2 = 0").coalesce(1).write.mode("append").parquet(f"{work_dir}/landing")  # seen twice
    args = dict(work_root=f"{work_dir}/tables", landing_dir=f"{work_dir}/landing", landing_format="parquet")
    stored = streams.load_first_files(spark, sf0001, args["work_root"], 1, args["landing_dir"], "parquet")
    before = loading.read_daily(spark, stored).count()
    daily = streams.stream_ingest(spark, sf0001, max_files_per_trigger=1, **args)
    expected = maintenance.daily_load_job(spark, sf0001)
    assert before < expected.count()
    assert_same_rows([tuple(r) for r in daily.collect()], [tuple(r) for r in expected.collect()])
    assert_same_rows([tuple(r) for r in loading.read_monthly(spark, stored).collect()],
                     [tuple(r) for r in maintenance.monthly_rollup_upsert(spark, sf0001).collect()])


def test_an_earlier_landing_takes_over_days_of_later_ones_only(spark, work_dir):
    def landed(*rows):
        texts = [(coin, dt.date(2022, 1, day), f'{{"market_data": {{"current_price": {{"usd": {price}}}}}}}', seq, 200,
                  dt.datetime(2022, 2, 1)) for coin, day, price, seq in rows]
        return spark.createDataFrame(texts, SNAPSHOT_LANDING)

    stored = loading.StoredTables(work_dir)
    before = spark.createDataFrame([("old", dt.date(2022, 1, 1), 1.0, "stored before")], COIN_RAW)
    loading.seed_tables(spark, stored, before, None)
    for label, batch in enumerate([landed(("a", 1, 5.0, 9), ("b", 1, 3.0, 4), ("old", 1, 7.0, 1)),
                                   landed(("a", 1, 2.0, 8), ("b", 1, 8.0, 6)), landed(("a", 1, 1.5, 8), ("a", 2, 4.0, 8))]):
        loading.load_batch(spark, stored, batch, label)
    rows = loading.read_daily(spark, stored).select("coin_id", F.dayofmonth("date"), "price").collect()
    assert sorted(map(tuple, rows)) == [("a", 1, 1.5), ("a", 2, 4.0), ("b", 1, 3.0), ("old", 1, 1.0)]
    monthly = {r.coin_id: (r.max_price, r.min_price) for r in loading.read_monthly(spark, stored).collect()}
    assert monthly == {"a": (4.0, 1.5), "b": (3.0, 3.0), "old": (1.0, 1.0)}


def test_batches_that_differ_in_documents_keep_their_own_rejects(spark, work_dir):
    stored = loading.StoredTables(work_dir)
    loading.create_tables(spark, stored)
    for text in ("{}", "[]"):
        landing = spark.createDataFrame([("a", dt.date(2022, 1, 1), text, 1, 200, dt.datetime(2022, 1, 2))], SNAPSHOT_LANDING)
        for _ in range(2):
            loading.quarantine_rejects(stored, landing, loading.batch_label(landing))
    assert loading.read_rejects(spark, stored).count() == 2


def test_batches_with_one_top_number_have_their_own_labels(spark, sf0001):
    landing = spark.read.parquet(f"{sf0001}/snapshot_landing.parquet").orderBy("arrival_seq", "coin_id", "date").limit(40)
    part = landing.filter(F.col("coin_id") != landing.first().coin_id)
    assert loading.batch_label(landing) == loading.batch_label(landing.repartition(3)) != loading.batch_label(part)


def test_rows_of_a_failed_write_are_kept(spark):
    with pytest.raises(RuntimeError, match="disk full") as error:
        with staged(spark.range(5)):
            raise RuntimeError("disk full")
    assert spark.read.parquet(error.value.__notes__[0].split()[-1]).count() == 5
