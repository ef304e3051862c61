"""Read-only jobs: each reads the stored tables from a folder and returns a result.

Every job takes ``(spark, tables_dir)`` plus its parameters with their usual
defaults, reads the tables it needs with declared schemas, and returns a lazy
DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotebook.functions.json_fields import MARKET_CAP, PRICE, VOLUME, market_data, measure
from quotebook.operators import backfill, calendar, comovement, documents, features, forecast, identifiers
from quotebook.operators import landing, market, monthly, outlook, rebound, risk, series, trends
from quotebook.operators.common import clean_price
from quotebook.sources.tables import read_table

REPORT_START, REPORT_END = "2022-01-01", "2022-04-14"
RECENT_AS_OF = "2023-12-31"


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "coin_raw")


def _landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "snapshot_landing")


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "backfill_requests")


def _calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "holiday_calendar")


# Reports on the daily table -------------------------------------------------

def rebound_report(spark: SparkSession, tables_dir: str, start: str = REPORT_START,
                   end: str = REPORT_END, streak: int = 3, currency: str = "usd") -> DataFrame:
    """Per coin in range: mean rise after three straight drops, and the latest market cap."""
    return rebound.rebound_report(_raw(spark, tables_dir), start, end, streak, currency)


def rebound_events(spark: SparkSession, tables_dir: str, start: str = REPORT_START,
                   end: str = REPORT_END, streak: int = 3) -> DataFrame:
    """Every rebound after three straight drops in the range, with its rise."""
    return rebound.rebound_events(_raw(spark, tables_dir), start, end, streak)


def monthly_avg_price(spark: SparkSession, tables_dir: str, start: str = REPORT_START,
                      end: str = REPORT_END) -> DataFrame:
    """Mean price per coin and month within the range, ordered by coin and month."""
    return monthly.monthly_avg_price(_raw(spark, tables_dir), start, end)


def monthly_min_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest and lowest price of every coin and month over the whole daily table."""
    return monthly.monthly_min_max(_raw(spark, tables_dir))


def monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, priced rows, mean, lowest and highest price per coin and month."""
    return monthly.monthly_summary(_raw(spark, tables_dir))


def monthly_table_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every disagreement between the maintained monthly table and a recomputation."""
    stored = read_table(spark, tables_dir, "coin_aggregated")
    return monthly.monthly_table_audit(_raw(spark, tables_dir), stored)


def latest_market_cap(spark: SparkSession, tables_dir: str, currency: str = "usd") -> DataFrame:
    """Each coin's market cap on its newest stored day (NULL there stays NULL)."""
    cap = measure(market_data(F.col("response"), currency), MARKET_CAP, currency)
    caps = _raw(spark, tables_dir).select("coin_id", "date", cap.alias("current_market_cap"))
    return series.latest_row(caps, value="current_market_cap")


def latest_row_per_coin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest stored day and price of every coin (NaN read as NULL)."""
    return series.latest_row(clean_price(_raw(spark, tables_dir).select("coin_id", "date", "price")))


def recent_price_series(spark: SparkSession, tables_dir: str, as_of: str | None = RECENT_AS_OF,
                        days: int = 30) -> DataFrame:
    """Each coin's prices after ``as_of - days`` (no upper bound), labelled, in date order.

    ``as_of=None`` uses the current day.
    """
    return series.recent_price_series(_raw(spark, tables_dir), as_of, days)


def risk_level(spark: SparkSession, tables_dir: str, high: float = 0.5,
               medium: float = 0.8) -> DataFrame:
    """High, Medium or Low Risk per coin from its worst two-step price ratio."""
    return risk.risk_level(_raw(spark, tables_dir), high, medium)


def max_drawdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per coin, the deepest fall from a running price peak, its day and the peak."""
    return risk.max_drawdown(_raw(spark, tables_dir))


def market_overview(spark: SparkSession, tables_dir: str, currency: str = "usd") -> DataFrame:
    """Daily totals of the whole market, and the leading coin with its share."""
    return market.market_overview(_raw(spark, tables_dir), currency)


def price_versions(spark: SparkSession, tables_dir: str, currency: str = "usd") -> DataFrame:
    """Price history of every coin and day across its landings."""
    return landing.price_versions(_landing(spark, tables_dir), currency)


def two_step_price_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored day with the price two rows earlier and the ratio to it."""
    return risk.two_step_ratios(_raw(spark, tables_dir))


def daily_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored day with neighbouring prices and the change from the previous one."""
    return series.daily_changes(clean_price(_raw(spark, tables_dir).select("coin_id", "date",
                                                                          "price")))


def gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run of missing days inside each coin's stored history."""
    return series.gap_runs(_raw(spark, tables_dir).select("coin_id", "date"))


def coin_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per coin: first and last day, stored days and missing days in between."""
    return series.coverage(_raw(spark, tables_dir).select("coin_id", "date"))


def extract_market_fields(spark: SparkSession, tables_dir: str,
                          currency: str = "usd") -> DataFrame:
    """Price, market cap and volume in one currency read from every stored document."""
    raw = _raw(spark, tables_dir).select("coin_id", "date",
                                         market_data(F.col("response"), currency).alias("_md"))
    md = F.col("_md")
    return raw.select("coin_id", "date",
                      measure(md, PRICE, currency).alias("price"),
                      measure(md, MARKET_CAP, currency).alias("market_cap"),
                      measure(md, VOLUME, currency).alias("volume"))


# Features and models --------------------------------------------------------

def feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row widened with lags, target, ratio, rolling stats, risk, volume, calendar."""
    return features.feature_table(_raw(spark, tables_dir), _calendar(spark, tables_dir))


def lag_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven previous prices and volumes and the next price of every stored row."""
    return features.lag_features(_raw(spark, tables_dir))


def rolling_price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-row rolling mean and sample variance of each coin's price."""
    return features.rolling_price_stats(_raw(spark, tables_dir))


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month, day, weekday and weekend flag of every stored day."""
    return calendar.calendar_features(_raw(spark, tables_dir))


def holiday_flags(spark: SparkSession, tables_dir: str,
                  flags: dict[str, str] | None = None) -> DataFrame:
    """US and China holiday flags of every stored day."""
    return calendar.holiday_flags(_raw(spark, tables_dir), _calendar(spark, tables_dir), flags)


def holiday_calendar_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The holiday calendar reduced to one row per country and day with its names."""
    return calendar.clean_calendar(_calendar(spark, tables_dir))


def model_training_set(spark: SparkSession, tables_dir: str,
                       cutoff: str = forecast.DEFAULT_CUTOFF) -> DataFrame:
    """Complete model rows per coin, split into train and test at the cutoff."""
    return forecast.model_training_set(_raw(spark, tables_dir), _calendar(spark, tables_dir),
                                       cutoff)


def ols_fit_per_key(spark: SparkSession, tables_dir: str,
                    cutoff: str = forecast.DEFAULT_CUTOFF) -> DataFrame:
    """One least-squares model per coin fit on its training rows."""
    return forecast.fit_per_coin(model_training_set(spark, tables_dir, cutoff))


def linear_predict(spark: SparkSession, tables_dir: str,
                   cutoff: str = forecast.DEFAULT_CUTOFF) -> DataFrame:
    """One-step-ahead predictions of every complete row from its coin's model."""
    return forecast.linear_predict(model_training_set(spark, tables_dir, cutoff))


def recursive_forecast(spark: SparkSession, tables_dir: str,
                       cutoff: str = forecast.DEFAULT_CUTOFF) -> DataFrame:
    """Recursive forecasts of each coin's test period."""
    return forecast.recursive_forecast(model_training_set(spark, tables_dir, cutoff))


def forecast_vs_actual(spark: SparkSession, tables_dir: str,
                       cutoff: str = forecast.DEFAULT_CUTOFF) -> DataFrame:
    """Each recursive forecast beside the real next price."""
    return forecast.forecast_vs_actual(model_training_set(spark, tables_dir, cutoff))


def coming_month_forecast(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Each coin's forecast price for the days after its stored history."""
    return forecast.coming_days(_raw(spark, tables_dir), _calendar(spark, tables_dir), days)


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per coin and month-end: forecast error of the next month, beside that of an unchanged price."""
    return forecast.backtest(model_training_set(spark, tables_dir))


# Landing audits ---------------------------------------------------------------

def snapshot_to_row(spark: SparkSession, tables_dir: str, currency: str = "usd") -> DataFrame:
    """Every successfully fetched landed document as a daily row with its price."""
    return landing.snapshot_rows(_landing(spark, tables_dir), currency)


def load_rejects(spark: SparkSession, tables_dir: str, currency: str = "usd") -> DataFrame:
    """Every landed row that cannot be loaded, with the reason."""
    return landing.load_rejects(_landing(spark, tables_dir), currency)


def landing_quality_summary(spark: SparkSession, tables_dir: str,
                            currency: str = "usd") -> DataFrame:
    """Per month: landed rows, loadable rows and rejects by reason."""
    return landing.quality_summary(_landing(spark, tables_dir), currency)


def landing_repeat_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed coin and day: landings, successes, exact repeats and distinct documents."""
    return landing.repeat_stats(_landing(spark, tables_dir))


def landing_conflicts(spark: SparkSession, tables_dir: str, currency: str = "usd") -> DataFrame:
    """Coin-days whose loadable landings disagree on price."""
    return landing.price_conflicts(_landing(spark, tables_dir), currency)


def late_arrivals(spark: SparkSession, tables_dir: str, max_lag_days: int = 1) -> DataFrame:
    """Per coin: loadable landings, late ones and the worst lag in days."""
    return landing.late_arrivals(_landing(spark, tables_dir), max_lag_days)


def fetch_failure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed fetches per coin and status with first and last occurrence."""
    return landing.fetch_failures(_landing(spark, tables_dir))


def approx_distinct_coins_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct coins with a successful landing, per month."""
    return landing.distinct_coins_per_month(_landing(spark, tables_dir))


def stored_vs_landed_diff(spark: SparkSession, tables_dir: str,
                          currency: str = "usd") -> DataFrame:
    """Stored days whose price differs from the latest loadable landing."""
    return landing.stored_vs_landed(_raw(spark, tables_dir), _landing(spark, tables_dir),
                                    currency)


def insert_if_absent(spark: SparkSession, tables_dir: str, currency: str = "usd") -> DataFrame:
    """Rows the loader would add: the first valid landing of each key not yet stored."""
    return landing.insert_if_absent(_landing(spark, tables_dir), _raw(spark, tables_dir),
                                    currency).drop("arrival_seq")


# Backfill requests ----------------------------------------------------------

def backfill_date_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per valid request and requested day."""
    return backfill.date_spine(_requests(spark, tables_dir))


def backfill_request_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request that cannot be expanded, with the first reason."""
    return backfill.request_rejects(_requests(spark, tables_dir))


def history_request_plan(spark: SparkSession, tables_dir: str,
                         base: str = backfill.DEFAULT_HISTORY_BASE) -> DataFrame:
    """The vendor history URL of every distinct requested coin and day."""
    return backfill.history_request_plan(_requests(spark, tables_dir), base)


def backfill_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid request: days, days done, completeness and first open day."""
    return backfill.backfill_progress(_requests(spark, tables_dir), _raw(spark, tables_dir),
                                      _landing(spark, tables_dir))


def missing_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested coin-days neither stored nor loadably landed, with fetch attempts."""
    return backfill.missing_snapshots(_requests(spark, tables_dir), _raw(spark, tables_dir),
                                      _landing(spark, tables_dir))


# Looking back and ahead --------------------------------------------------------

def drop_strategy_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily profit of buying after three drops in a row, beside buying on any day."""
    return outlook.drop_strategy(_raw(spark, tables_dir))


def price_range_outlook(spark: SparkSession, tables_dir: str, horizons: int = 30) -> DataFrame:
    """The range each coin's price would lie in on the next days if it moved as it always has."""
    return outlook.price_ranges(_raw(spark, tables_dir), horizons)


def price_trends(spark: SparkSession, tables_dir: str, penalty: float = 1.0) -> DataFrame:
    """Every coin's history divided into trends of steady growth or decline."""
    return trends.price_trends(_raw(spark, tables_dir), penalty)


def co_moving_coins(spark: SparkSession, tables_dir: str, partners: int = 5, min_days: int = 90) -> DataFrame:
    """The coins whose daily returns move most closely with each coin's."""
    return comovement.co_moving_coins(_raw(spark, tables_dir), partners, min_days)


def unknown_coin_ids(spark: SparkSession, tables_dir: str, max_distance: int = 2) -> DataFrame:
    """Every mistyped coin id of requests and landings, with the known id that was probably meant."""
    return identifiers.unknown_coin_ids(_requests(spark, tables_dir), _landing(spark, tables_dir), _raw(spark, tables_dir), max_distance)


def vendor_field_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field that vendor documents have held, with its types and first and last landing."""
    return documents.field_history(_landing(spark, tables_dir))
