"""Operators over landed snapshots: validity, first and latest landings, audits.

A landed row is *valid* for loading when its fetch returned 200, both keys
are set, and the document holds a finite ``market_data.current_price.<cur>``.
Keys compare exactly: case and surrounding spaces matter.

The landing is the skewed table (one coin may be fetched every minute of an
hour, every day).  Nothing here windows or collects per coin.  Prices are
compared per key and landing batch, on numbers alone; documents are read again
only where one batch holds several prices, or for the days to be added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotebook.functions.dates import month_start
from quotebook.functions.json_fields import PRICE, finite_or_null, market_data, measure
from quotebook.operators.common import join_small, series_window

NULL_KEY, FETCH_FAILED, NO_PRICE = "null_key", "fetch_failed", "no_price"
KEYS = ["coin_id", "date"]
BATCH = [*KEYS, "arrival_seq"]


def with_price(landing: DataFrame, currency: str = "usd") -> DataFrame:
    """Add ``price``: the document's finite price in ``currency`` or NULL.

    A frame that already has ``price`` was parsed before (see
    :func:`parsed_landing`) and is returned as it is.
    """
    if "price" in landing.columns:
        return landing
    return landing.withColumn("price", measure(market_data(F.col("response"), currency), PRICE, currency))


def parsed_landing(landing: DataFrame, currency: str = "usd") -> DataFrame:
    """The landing with its price and without its documents, small enough to keep for several steps."""
    return with_price(landing, currency).drop("response")


def reject_reason(price: Column | None = None) -> Column:
    """First reason a landed row cannot be loaded, NULL for a valid row."""
    price = F.col("price") if price is None else price
    return (F.when(F.col("coin_id").isNull() | F.col("date").isNull(), F.lit(NULL_KEY))
             .when(F.col("status") != 200, F.lit(FETCH_FAILED))
             .when(price.isNull(), F.lit(NO_PRICE)))


def valid_rows(landing: DataFrame, currency: str = "usd") -> DataFrame:
    """Landed rows that can be loaded, with their extracted ``price``."""
    ok = (F.col("status") == 200) & F.col("coin_id").isNotNull() & F.col("date").isNotNull()
    return with_price(landing.where(ok), currency).where(F.col("price").isNotNull())


def snapshot_rows(landing: DataFrame, currency: str = "usd") -> DataFrame:
    """Every status-200 landed row as a daily-table row with its extracted price."""
    return (with_price(landing.where(F.col("status") == 200), currency)
            .select("coin_id", "date", "price", "response", "arrival_seq"))


def load_rejects(landing: DataFrame, currency: str = "usd") -> DataFrame:
    """Every landed row that cannot be loaded, repeats included, with its reason."""
    rows = with_price(landing, currency).withColumn("reason", reject_reason())
    return (rows.where(F.col("reason").isNotNull())
                .select("coin_id", "date", "arrival_seq", "status", "landed_at", "reason"))


def quality_summary(landing: DataFrame, currency: str = "usd") -> DataFrame:
    """Per month of the described day: all rows, valid rows and rejects by reason."""
    reason = reject_reason(measure(market_data(F.col("response"), currency), PRICE, currency))
    rows = landing.select(month_start("date").alias("year_month"), reason.alias("reason"))
    return rows.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("reason").isNull()).alias("n_valid"),
        F.count_if(F.col("reason") == NULL_KEY).alias("n_null_key"),
        F.count_if(F.col("reason") == FETCH_FAILED).alias("n_fetch_failed"),
        F.count_if(F.col("reason") == NO_PRICE).alias("n_no_price"),
    )


def _order_struct(*values: str) -> Column:
    return F.struct(F.col("arrival_seq").alias("arrival_seq"),
                    F.col("response").alias("response"),
                    *[F.col(v).alias(v) for v in values])


def _loadable(landing: DataFrame) -> DataFrame:
    """Fetched rows with both keys; whether they hold a price is left to the aggregates.

    A filter on the price would move below its projection and parse every document twice.
    """
    return landing.where((F.col("status") == 200) & F.col("coin_id").isNotNull() & F.col("date").isNotNull())


def batch_prices(landing: DataFrame, currency: str = "usd") -> DataFrame:
    """Per key and landing batch with valid rows: their number and the prices they hold.

    ``first_price`` and ``last_price`` are those of the smallest and the greatest
    document; they differ from each other only if the batch holds several prices.
    """
    batches = (with_price(_loadable(landing), currency).groupBy(*BATCH)
               .agg(F.count("price").alias("n_valid"), F.min("price").alias("min_price"), F.max("price").alias("max_price"))
               .where("n_valid > 0"))
    disputed = batches.where("min_price != max_price").select(*BATCH)
    document = F.when(F.col("price").isNotNull(), F.struct("response", "price"))
    settled = (with_price(join_small(_loadable(landing), disputed, BATCH, "left_semi"), currency).groupBy(*BATCH)
               .agg(F.min(document).getField("price").alias("first"), F.max(document).getField("price").alias("last")))
    return batches.join(settled, BATCH, "left").select(
        *BATCH, "n_valid", "min_price", "max_price", F.coalesce("first", "min_price").alias("first_price"),
        F.coalesce("last", "max_price").alias("last_price"))


def price_versions(landing: DataFrame, currency: str = "usd") -> DataFrame:
    """Price history of every key: one row for each price it took on, from batch to batch.

    The price known at batch ``s`` is that of the version with ``valid_from <= s`` and
    ``valid_to`` NULL or above ``s``.  A price that comes back starts a new version.
    """
    in_order = Window.partitionBy(*KEYS).orderBy("arrival_seq")
    before = F.lag("last_price").over(in_order)
    changes = (batch_prices(landing, currency).withColumn("before", before)
               .where(F.col("before").isNull() | (F.col("before") != F.col("last_price"))))
    return changes.select(*KEYS, F.row_number().over(in_order).alias("version"), F.col("last_price").alias("price"),
                          F.col("arrival_seq").alias("valid_from"), F.lead("arrival_seq").over(in_order).alias("valid_to"))


def latest_landed(landing: DataFrame) -> DataFrame:
    """Per key, the status-200 row with the highest ``arrival_seq`` (ties: greatest response)."""
    latest = F.max(F.struct("arrival_seq", "response")).alias("_last")
    return _loadable(landing).groupBy(*KEYS).agg(latest).select(*KEYS, "_last.response", "_last.arrival_seq")


def first_batches(landing: DataFrame, currency: str = "usd") -> DataFrame:
    """Per key with a valid landing, the batch of the first one."""
    first = F.min(F.when(F.col("price").isNotNull(), F.col("arrival_seq"))).alias("arrival_seq")
    return with_price(_loadable(landing), currency).groupBy(*KEYS).agg(first).where("arrival_seq is not null")


def first_documents(landing: DataFrame, batches: DataFrame, currency: str = "usd") -> DataFrame:
    """Price and document of the smallest valid document in each of the given key batches.

    Documents are read for these batches only.
    """
    document = F.min(F.when(F.col("price").isNotNull(), F.struct("response", "price"))).alias("_first")
    rows = with_price(join_small(_loadable(landing), batches.select(*BATCH), BATCH, "left_semi"), currency)
    return rows.groupBy(*BATCH).agg(document).select(*KEYS, "_first.price", "_first.response", "arrival_seq")


def insert_if_absent(landing: DataFrame, stored: DataFrame, currency: str = "usd",
                     parsed: DataFrame | None = None) -> DataFrame:
    """Daily rows to add: the first valid landing of every key the stored table lacks, and its batch.

    Stored keys are never touched, even when landings disagree with them, so
    a replay of the same landing adds nothing.  The keys and batches to add are
    found without documents, in ``parsed`` (see :func:`parsed_landing`) if it is
    given; only their documents are read.
    """
    first = first_batches(landing if parsed is None else parsed, currency)
    return first_documents(landing, first.join(stored.select(*KEYS), KEYS, "left_anti"), currency)


def overtaken_days(landing: DataFrame, loaded: DataFrame, currency: str = "usd") -> DataFrame:
    """Batches that may supply a day before the batch it was loaded from.

    ``loaded`` names in ``arrival_seq`` the batch of each day; a day without one
    wasn't loaded from a landing and keeps its row.  A day's own batch counts too:
    the other part of it may hold a smaller document.
    """
    known = loaded.where("arrival_seq is not null").select(*KEYS, F.col("arrival_seq").alias("loaded_seq"))
    return first_batches(landing, currency).join(known, KEYS).where("arrival_seq <= loaded_seq").select(*BATCH)


def repeat_stats(landing: DataFrame) -> DataFrame:
    """Per landed key: rows, successes, exact whole-row repeats, distinct documents, seq range."""
    # A document is identified by its SHA-256 digest (NULL for no document),
    # so the shuffles below move 32 bytes per row instead of the whole text.
    rows = (landing.where(F.col("coin_id").isNotNull() & F.col("date").isNotNull())
                   .withColumn("response", F.sha2(F.col("response"), 256)))
    # Three aggregation levels, each with map-side partial aggregation: the
    # first hashes on all six columns, so even a key holding a large share of
    # the landing is spread over many tasks; later levels see only counts.
    cols = ["coin_id", "date", "response", "arrival_seq", "status", "landed_at"]
    per_row = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    per_doc = per_row.groupBy("coin_id", "date", "response", "status").agg(
        F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_distinct_rows"),
        F.min("arrival_seq").alias("_lo"), F.max("arrival_seq").alias("_hi"))
    # (key, response, status) is unique in per_doc, so counting non-null
    # status-200 documents there counts distinct documents.
    ok_doc = F.when(F.col("status") == 200, F.col("response"))
    return per_doc.groupBy(*KEYS).agg(
        F.sum("_n").cast("long").alias("n_rows"),
        F.sum(F.when(F.col("status") == 200, F.col("_n")).otherwise(0)).cast("long")
         .alias("n_ok"),
        (F.sum("_n") - F.sum("_distinct_rows")).cast("long").alias("n_exact_repeats"),
        F.count(ok_doc).alias("n_distinct_responses"),
        F.min("_lo").alias("first_arrival_seq"),
        F.max("_hi").alias("last_arrival_seq"),
    )


def price_conflicts(landing: DataFrame, currency: str = "usd") -> DataFrame:
    """Keys whose valid landings hold at least two different prices."""
    return (batch_prices(landing, currency).groupBy(*KEYS).agg(
                F.sum("n_valid").alias("n_valid"),
                F.min("min_price").alias("min_price"),
                F.max("max_price").alias("max_price"),
                F.min_by("first_price", "arrival_seq").alias("first_price"),
                F.max_by("last_price", "arrival_seq").alias("last_price"))
            .where(F.col("min_price") != F.col("max_price")))


def late_arrivals(landing: DataFrame, max_lag_days: int = 1, currency: str = "usd") -> DataFrame:
    """Per coin: valid landings, those landed more than ``max_lag_days`` after their day, worst lag."""
    rows = valid_rows(landing, currency)
    # The UTC day of the landing time, from epoch seconds: independent of the
    # session time zone.
    landed_day = F.floor(F.unix_seconds(F.col("landed_at")) / 86400)
    lag = landed_day - F.datediff(F.col("date"), F.lit("1970-01-01").cast("date"))
    return (rows.select("coin_id", lag.alias("lag_days"))
                .groupBy("coin_id").agg(
                    F.count(F.lit(1)).alias("n_valid"),
                    F.count_if(F.col("lag_days") > max_lag_days).alias("n_late"),
                    F.max("lag_days").cast("int").alias("max_lag_days")))


def fetch_failures(landing: DataFrame) -> DataFrame:
    """Per coin as given and failing status: count, first and last landing time."""
    rows = landing.where((F.col("status") != 200) & F.col("coin_id").isNotNull())
    return rows.groupBy("coin_id", "status").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"))


def distinct_coins_per_month(landing: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct coins with a successful landing, per month (HyperLogLog++)."""
    ok = (F.col("status") == 200) & F.col("coin_id").isNotNull() & F.col("date").isNotNull()
    return (landing.where(ok)
                   .groupBy(month_start("date").alias("year_month"))
                   .agg(F.approx_count_distinct("coin_id", rsd=relative_sd).alias("n_coins")))


def stored_vs_landed(stored: DataFrame, landing: DataFrame, currency: str = "usd") -> DataFrame:
    """Stored days whose price is NULL or differs from the latest valid landing of the key."""
    last = batch_prices(landing, currency).groupBy(*KEYS).agg(
        F.max_by("last_price", "arrival_seq").alias("price"), F.max("arrival_seq").alias("arrival_seq"))
    stored_price = F.when(~F.isnan("price"), F.col("price"))
    both = stored.select(*KEYS, stored_price.alias("stored_price")).join(last, KEYS, "inner")
    differs = F.col("stored_price").isNull() | (F.col("stored_price") != F.col("price"))
    return both.where(differs).select(*KEYS, "stored_price",
                                      F.col("price").alias("landed_price"),
                                      F.col("arrival_seq").alias("landed_arrival_seq"))


def last_documents(landing: DataFrame, batches: DataFrame, currency: str = "usd") -> DataFrame:
    """Price and document of the greatest valid document in each of the given key batches.

    Documents are read for these batches only.
    """
    document = F.max(F.when(F.col("price").isNotNull(), F.struct("response", "price"))).alias("_last")
    rows = with_price(join_small(_loadable(landing), batches.select(*BATCH), BATCH, "left_semi"), currency)
    return rows.groupBy(*BATCH).agg(document).select(*BATCH, "_last.price", "_last.response")


def suspect_prices(stored: DataFrame, around: int = 3, factor: float = 2.0) -> DataFrame:
    """Stored days whose price is far from its coin's usual price at that time.

    ``usual_price`` is the median of the finite prices of the row and the ``around`` rows
    before and after it.  A price is suspect below ``usual_price / factor`` or above
    ``usual_price * factor``.
    """
    rows = stored.select(*KEYS, finite_or_null(F.col("price")).alias("price"))
    near = F.array_sort(F.collect_list("price").over(series_window().rowsBetween(-around, around)))
    many = F.size("near")
    middle = (F.try_element_at("near", F.floor((many + 1) / 2).cast("int")) + F.try_element_at("near", F.floor(many / 2 + 1).cast("int"))) / 2
    return (rows.withColumn("near", near).where("size(near) > 0").select(*KEYS, "price", middle.alias("usual_price"))
            .where("usual_price > 0").where(_is_suspect(factor)))


def _is_suspect(factor: float) -> Column:
    return (F.col("price") < F.col("usual_price") / factor) | (F.col("price") > F.col("usual_price") * factor)


def plausible_documents(landing: DataFrame, suspects: DataFrame, factor: float = 2.0, currency: str = "usd") -> DataFrame:
    """For each suspect day with one, the latest landing whose price is plausible then: price, document and batch."""
    days = suspects.select(*KEYS, "usual_price")
    rows = with_price(join_small(_loadable(landing), days, KEYS, "inner"), currency).where(F.col("price").isNotNull() & ~_is_suspect(factor))
    latest = F.max(F.struct("arrival_seq", "response", "price")).alias("_last")
    return rows.groupBy(*KEYS).agg(latest).select(*KEYS, "_last.price", "_last.response", "_last.arrival_seq")
