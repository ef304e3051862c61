"""Expected-result SQL of the report jobs, for DuckDB over the same tables.

Each constant states, in plain SQL over views named like the tables, what
one job returns; the tests run both and compare.  They are written for
clarity, not speed, and share only the small expressions defined first.
"""

from __future__ import annotations


def _measure(field: str, currency: str = "usd") -> str:
    """A document measure: a finite JSON number at the path, else NULL."""
    path = f"'$.market_data.{field}.{currency}'"
    value = f"json_extract(response, {path})"
    return (f"(CASE WHEN json_valid(response) AND json_type({value}) IN ('DOUBLE', 'BIGINT', "
            f"'UBIGINT') AND isfinite(CAST({value} AS DOUBLE)) THEN CAST({value} AS DOUBLE) END)")


USD_PRICE = _measure("current_price")
USD_MARKET_CAP = _measure("market_cap")
USD_VOLUME = _measure("total_volume")
CLEAN_PRICE = "(CASE WHEN isnan(price) THEN NULL ELSE price END)"
MONTH = "CAST(date_trunc('month', date) AS DATE)"
VALID_LANDING = ("status = 200 AND coin_id IS NOT NULL AND date IS NOT NULL "
                 f"AND {USD_PRICE} IS NOT NULL")


def _strict_date(col: str) -> str:
    part = [f"TRY_CAST(split_part({col}, '-', {i}) AS INTEGER)" for i in (1, 2, 3)]
    return (f"(CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
            f"AND {part[0]} >= 1 THEN TRY(make_date({part[0]}, {part[1]}, {part[2]})) END)")


def _given(col: str) -> str:
    return f"({col} IS NOT NULL AND {col} <> '')"


REQUESTS_CLASSIFIED = f"""
    SELECT request_id, coin_id, reason, coalesce(d, s) AS lo, coalesce(d, e) AS hi
    FROM (
        SELECT *,
            CASE WHEN NOT has_coin THEN 'no_coin'
                 WHEN has_day AND d IS NULL THEN 'bad_date'
                 WHEN has_day THEN NULL
                 WHEN has_start <> has_end THEN 'half_range'
                 WHEN NOT has_start AND NOT has_end THEN 'no_dates'
                 WHEN s IS NULL OR e IS NULL THEN 'bad_range'
                 WHEN s > e THEN 'reversed_range' END AS reason
        FROM (
            SELECT request_id, coin_id, {_given('coin_id')} AS has_coin,
                   {_given('date')} AS has_day, {_given('start_date')} AS has_start,
                   {_given('end_date')} AS has_end, {_strict_date('date')} AS d,
                   {_strict_date('start_date')} AS s, {_strict_date('end_date')} AS e
            FROM backfill_requests))
"""

BACKFILL_SPINE = f"""
    SELECT request_id, coin_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date
    FROM ({REQUESTS_CLASSIFIED}) WHERE reason IS NULL
"""

REBOUND_ROWS = f"""
    SELECT *, sum(is_drop) OVER (PARTITION BY coin_id ORDER BY date
                                 ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS drops3
    FROM (
        SELECT *, CASE WHEN price < lag(price) OVER w THEN 1 ELSE 0 END AS is_drop,
               lead(price) OVER w AS next_price
        FROM (SELECT coin_id, date, {CLEAN_PRICE} AS price, {USD_MARKET_CAP} AS market_cap
              FROM coin_raw WHERE date BETWEEN DATE '2022-01-01' AND DATE '2022-04-14')
        WINDOW w AS (PARTITION BY coin_id ORDER BY date))
"""

REBOUND_REPORT_SQL = f"""
SELECT coin_id,
       avg(CASE WHEN drops3 = 3 AND next_price > price THEN next_price - price END)
           AS avg_nominal_increase,
       avg(CASE WHEN drops3 = 3 AND next_price > price AND price <> 0
                THEN (next_price - price) / price END) AS avg_percentage_increase,
       max(CASE WHEN newest THEN market_cap END) AS current_market_cap
FROM (SELECT *, date = max(date) OVER (PARTITION BY coin_id) AS newest FROM ({REBOUND_ROWS}))
GROUP BY coin_id
"""

REBOUND_EVENTS_SQL = f"""
SELECT coin_id, date, price, next_price, next_price - price AS nominal_increase,
       CASE WHEN price <> 0 THEN (next_price - price) / price END AS fraction_increase
FROM ({REBOUND_ROWS}) WHERE drops3 = 3 AND next_price > price
"""

MONTHLY_AVG_PRICE_SQL = f"""
SELECT coin_id, strftime(date, '%Y-%m-01') AS year_month, avg({CLEAN_PRICE}) AS avg_price
FROM coin_raw WHERE date BETWEEN DATE '2022-01-01' AND DATE '2022-04-14'
GROUP BY ALL ORDER BY coin_id, year_month
"""

MONTHLY_MIN_MAX_SQL = f"""
SELECT coin_id, {MONTH} AS year_month, max({CLEAN_PRICE}) AS max_price,
       min({CLEAN_PRICE}) AS min_price
FROM coin_raw GROUP BY ALL
"""

MONTHLY_SUMMARY_SQL = f"""
SELECT coin_id, {MONTH} AS year_month, count(*) AS n_rows, count({CLEAN_PRICE}) AS n_priced,
       avg({CLEAN_PRICE}) AS avg_price, min({CLEAN_PRICE}) AS min_price,
       max({CLEAN_PRICE}) AS max_price
FROM coin_raw GROUP BY ALL
"""

MONTHLY_TABLE_AUDIT_SQL = f"""
WITH e AS ({MONTHLY_MIN_MAX_SQL}),
s AS (
    SELECT a.coin_id, a.year_month, count(*) AS n_stored,
           max(CASE WHEN a.max_price IS DISTINCT FROM e.max_price
                      OR a.min_price IS DISTINCT FROM e.min_price THEN 1 ELSE 0 END) AS differs
    FROM coin_aggregated a LEFT JOIN e USING (coin_id, year_month) GROUP BY ALL)
SELECT * FROM (
    SELECT coalesce(e.coin_id, s.coin_id) AS coin_id,
           coalesce(e.year_month, s.year_month) AS year_month,
           CASE WHEN s.n_stored IS NULL THEN 'missing'
                WHEN e.coin_id IS NULL THEN 'orphan'
                WHEN s.differs = 1 THEN 'stale'
                WHEN s.n_stored > 1 THEN 'repeated' END AS issue,
           CAST(coalesce(s.n_stored, 0) AS BIGINT) AS n_stored,
           e.max_price AS expected_max, e.min_price AS expected_min
    FROM e FULL JOIN s ON e.coin_id = s.coin_id AND e.year_month = s.year_month)
WHERE issue IS NOT NULL
"""

LATEST_MARKET_CAP_SQL = f"""
SELECT coin_id, date, {USD_MARKET_CAP} AS current_market_cap
FROM coin_raw QUALIFY date = max(date) OVER (PARTITION BY coin_id)
"""

LATEST_ROW_PER_COIN_SQL = f"""
SELECT coin_id, date, {CLEAN_PRICE} AS price
FROM coin_raw QUALIFY date = max(date) OVER (PARTITION BY coin_id)
"""

TWO_STEP_PRICE_RATIO_SQL = f"""
SELECT coin_id, date, price, price_d2,
       CASE WHEN price_d2 <> 0 THEN price / price_d2 END AS price_diff
FROM (SELECT coin_id, date, {CLEAN_PRICE} AS price,
             lag({CLEAN_PRICE}, 2) OVER (PARTITION BY coin_id ORDER BY date) AS price_d2
      FROM coin_raw)
"""

RISK_LEVEL_SQL = f"""
SELECT coin_id, CASE WHEN min(price_diff) <= 0.5 THEN 'High Risk'
                     WHEN min(price_diff) <= 0.8 THEN 'Medium Risk'
                     ELSE 'Low Risk' END AS risk_level
FROM ({TWO_STEP_PRICE_RATIO_SQL}) GROUP BY coin_id
"""

MAX_DRAWDOWN_SQL = f"""
SELECT coin_id, min(drawdown) AS max_drawdown,
       arg_min(date, (drawdown, date)) FILTER (WHERE drawdown IS NOT NULL) AS trough_date,
       arg_min(peak, (drawdown, date)) FILTER (WHERE drawdown IS NOT NULL) AS peak_price
FROM (SELECT *, CASE WHEN peak <> 0 THEN price / peak - 1 END AS drawdown
      FROM (SELECT coin_id, date, {CLEAN_PRICE} AS price,
                   max({CLEAN_PRICE}) OVER (PARTITION BY coin_id ORDER BY date
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
            FROM coin_raw))
GROUP BY coin_id
"""

DAILY_PRICE_CHANGES_SQL = f"""
SELECT coin_id, date, price, prev_price, next_price, price - prev_price AS change,
       CASE WHEN prev_price <> 0 THEN (price - prev_price) / prev_price END AS pct_change
FROM (SELECT coin_id, date, {CLEAN_PRICE} AS price,
             lag({CLEAN_PRICE}) OVER w AS prev_price, lead({CLEAN_PRICE}) OVER w AS next_price
      FROM coin_raw WINDOW w AS (PARTITION BY coin_id ORDER BY date))
"""

GAP_REPORT_SQL = """
SELECT coin_id, date + 1 AS gap_start, next_date - 1 AS gap_end,
       CAST(next_date - date - 1 AS INTEGER) AS gap_days
FROM (SELECT coin_id, date, lead(date) OVER (PARTITION BY coin_id ORDER BY date) AS next_date
      FROM coin_raw)
WHERE next_date - date > 1
"""

COIN_COVERAGE_SQL = """
SELECT coin_id, min(date) AS first_date, max(date) AS last_date, count(*) AS n_days,
       CAST(max(date) - min(date) + 1 - count(*) AS BIGINT) AS missing_days
FROM coin_raw GROUP BY coin_id
"""

EXTRACT_MARKET_FIELDS_SQL = f"""
SELECT coin_id, date, {USD_PRICE} AS price, {USD_MARKET_CAP} AS market_cap,
       {USD_VOLUME} AS volume
FROM coin_raw
"""

HOLIDAY_DAYS = """
SELECT date, max(CASE WHEN country = 'US' THEN 1 ELSE 0 END) AS us_holiday,
       max(CASE WHEN country = 'CN' THEN 1 ELSE 0 END) AS cn_holiday
FROM holiday_calendar WHERE country IN ('US', 'CN') GROUP BY date
"""

_PRICE_LAGS = ", ".join(f"lag(price, {i}) OVER w AS price_d{i}" for i in range(1, 8))
# The seven prices of the rolling frame, oldest first, and the two-pass
# mean and sample variance over them.
_FRAME = [f"lag(price, {i}) OVER w" for i in range(6, 0, -1)] + ["price"]
_FULL = " AND ".join(f"{v} IS NOT NULL" for v in _FRAME)
_MEAN = f"(({' + '.join(_FRAME)}) / 7.0)"
_VARIANCE = f"(({' + '.join(f'({v} - {_MEAN}) * ({v} - {_MEAN})' for v in _FRAME)}) / 6.0)"
_VOLUME_LAGS = ", ".join(f"lag(volume, {i}) OVER w AS volume_d{i}" for i in range(1, 8))
_PRICE_LAG_COLS = ", ".join(f"price_d{i}" for i in range(1, 8))
_VOLUME_LAG_COLS = ", ".join(f"volume_d{i}" for i in range(1, 8))

PANEL_WINDOWS = f"""
SELECT *, {_PRICE_LAGS}, lead(price) OVER w AS price_f1,
       CASE WHEN {_FULL} THEN {_MEAN} END AS r7_price_trend,
       CASE WHEN {_FULL} THEN {_VARIANCE} END AS r7_price_variance,
       {_VOLUME_LAGS}
FROM (SELECT coin_id, date, {CLEAN_PRICE} AS price, response, {USD_VOLUME} AS volume
      FROM coin_raw)
WINDOW w AS (PARTITION BY coin_id ORDER BY date)
"""

CALENDAR_COLS = """
CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day,
CAST(isodow(date) - 1 AS INTEGER) AS day_of_week,
CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS weekend
"""

FEATURE_TABLE_SQL = f"""
SELECT x.coin_id, x.date, x.price, x.response,
       CASE WHEN min(price_diff) OVER (PARTITION BY coin_id) <= 0.5 THEN 'High Risk'
            WHEN min(price_diff) OVER (PARTITION BY coin_id) <= 0.8 THEN 'Medium Risk'
            ELSE 'Low Risk' END AS risk_level,
       {_PRICE_LAG_COLS}, price_diff, r7_price_trend, r7_price_variance, price_f1, volume,
       {_VOLUME_LAG_COLS}, {CALENDAR_COLS},
       CAST(coalesce(h.us_holiday, 0) AS INTEGER) AS us_holiday,
       CAST(coalesce(h.cn_holiday, 0) AS INTEGER) AS cn_holiday
FROM (SELECT *, CASE WHEN price_d2 <> 0 THEN price / price_d2 END AS price_diff
      FROM ({PANEL_WINDOWS})) x
LEFT JOIN ({HOLIDAY_DAYS}) h USING (date)
"""

LAG_FEATURES_SQL = f"""
SELECT coin_id, date, {_PRICE_LAG_COLS}, price_f1, volume, {_VOLUME_LAG_COLS}
FROM ({PANEL_WINDOWS})
"""

ROLLING_PRICE_STATS_SQL = f"""
SELECT coin_id, date, r7_price_trend, r7_price_variance FROM ({PANEL_WINDOWS})
"""

CALENDAR_FEATURES_SQL = f"""
SELECT date, {CALENDAR_COLS} FROM (SELECT DISTINCT date FROM coin_raw)
"""

HOLIDAY_FLAGS_SQL = f"""
SELECT d.date, CAST(coalesce(h.us_holiday, 0) AS INTEGER) AS us_holiday,
       CAST(coalesce(h.cn_holiday, 0) AS INTEGER) AS cn_holiday
FROM (SELECT DISTINCT date FROM coin_raw) d LEFT JOIN ({HOLIDAY_DAYS}) h USING (date)
"""

HOLIDAY_CALENDAR_CLEAN_SQL = """
SELECT country, date,
       coalesce(list_sort(list_distinct(list(holiday_name) FILTER (WHERE holiday_name IS NOT NULL))),
                []::VARCHAR[]) AS holiday_names
FROM holiday_calendar GROUP BY country, date
"""

MODEL_TRAINING_SET_SQL = f"""
SELECT x.date, x.coin_id, price, price_f1, {_PRICE_LAG_COLS},
       CASE WHEN isodow(x.date) >= 6 THEN 1 ELSE 0 END AS weekend,
       CAST(coalesce(h.us_holiday, 0) AS INTEGER) AS us_holiday,
       CAST(coalesce(h.cn_holiday, 0) AS INTEGER) AS cn_holiday,
       CASE WHEN x.date <= DATE '2021-12-31' THEN 'train' ELSE 'test' END AS split
FROM ({PANEL_WINDOWS}) x LEFT JOIN ({HOLIDAY_DAYS}) h USING (date)
WHERE price IS NOT NULL AND price_f1 IS NOT NULL
  AND {" AND ".join(f"price_d{i} IS NOT NULL" for i in range(1, 8))}
"""

SNAPSHOT_TO_ROW_SQL = f"""
SELECT coin_id, date, {USD_PRICE} AS price, response, arrival_seq
FROM snapshot_landing WHERE status = 200
"""

LOAD_REASON = f"""
CASE WHEN coin_id IS NULL OR date IS NULL THEN 'null_key'
     WHEN status <> 200 THEN 'fetch_failed'
     WHEN {USD_PRICE} IS NULL THEN 'no_price' END
"""

LOAD_REJECTS_SQL = f"""
SELECT coin_id, date, arrival_seq, status, landed_at, {LOAD_REASON} AS reason
FROM snapshot_landing WHERE {LOAD_REASON} IS NOT NULL
"""

LANDING_QUALITY_SUMMARY_SQL = f"""
SELECT year_month, count(*) AS n_rows, count(*) FILTER (WHERE reason IS NULL) AS n_valid,
       count(*) FILTER (WHERE reason = 'null_key') AS n_null_key,
       count(*) FILTER (WHERE reason = 'fetch_failed') AS n_fetch_failed,
       count(*) FILTER (WHERE reason = 'no_price') AS n_no_price
FROM (SELECT {MONTH} AS year_month, {LOAD_REASON} AS reason FROM snapshot_landing)
GROUP BY year_month
"""

LANDING_REPEAT_STATS_SQL = """
SELECT coin_id, date, count(*) AS n_rows, count(*) FILTER (WHERE status = 200) AS n_ok,
       count(*) - count(DISTINCT (coin_id, date, response, arrival_seq, status, landed_at))
           AS n_exact_repeats,
       count(DISTINCT CASE WHEN status = 200 THEN response END) AS n_distinct_responses,
       min(arrival_seq) AS first_arrival_seq, max(arrival_seq) AS last_arrival_seq
FROM snapshot_landing WHERE coin_id IS NOT NULL AND date IS NOT NULL
GROUP BY coin_id, date
"""

VALID_ROWS = f"""
SELECT coin_id, date, response, arrival_seq, landed_at, {USD_PRICE} AS price
FROM snapshot_landing WHERE {VALID_LANDING}
"""

LANDING_CONFLICTS_SQL = f"""
SELECT coin_id, date, count(*) AS n_valid, min(price) AS min_price, max(price) AS max_price,
       arg_min(price, (arrival_seq, response)) AS first_price,
       arg_max(price, (arrival_seq, response)) AS last_price
FROM ({VALID_ROWS}) GROUP BY coin_id, date HAVING min(price) <> max(price)
"""

LATE_ARRIVALS_SQL = f"""
SELECT coin_id, count(*) AS n_valid, count(*) FILTER (WHERE lag_days > 1) AS n_late,
       CAST(max(lag_days) AS INTEGER) AS max_lag_days
FROM (SELECT coin_id, CAST(landed_at AT TIME ZONE 'UTC' AS DATE) - date AS lag_days
      FROM ({VALID_ROWS}))
GROUP BY coin_id
"""

FETCH_FAILURE_SUMMARY_SQL = """
SELECT coin_id, status, count(*) AS n_rows, min(landed_at) AS first_landed_at,
       max(landed_at) AS last_landed_at
FROM snapshot_landing WHERE status <> 200 AND coin_id IS NOT NULL GROUP BY coin_id, status
"""

APPROX_DISTINCT_COINS_PER_MONTH_SQL = f"""
SELECT {MONTH} AS year_month, count(DISTINCT coin_id) AS n_coins
FROM snapshot_landing WHERE status = 200 AND coin_id IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
"""

STORED_VS_LANDED_DIFF_SQL = f"""
SELECT r.coin_id, r.date, {CLEAN_PRICE.replace('price', 'r.price')} AS stored_price,
       l.price AS landed_price, l.arrival_seq AS landed_arrival_seq
FROM coin_raw r JOIN (
    SELECT * FROM ({VALID_ROWS})
    QUALIFY row_number() OVER (PARTITION BY coin_id, date
                               ORDER BY arrival_seq DESC, response DESC) = 1) l
  ON r.coin_id = l.coin_id AND r.date = l.date
WHERE stored_price IS NULL OR stored_price <> landed_price
"""

PRICE_RESTATEMENT_JOB_SQL = f"""
SELECT coin_id, date, CASE WHEN restated THEN new_price ELSE price END AS price,
       CASE WHEN restated THEN new_response ELSE response END AS response, restated
FROM (
    SELECT r.*, l.price AS new_price, l.response AS new_response,
           l.price IS NOT NULL AND (r.price IS NULL OR isnan(r.price) OR r.price <> l.price) AS restated
    FROM coin_raw r LEFT JOIN (
        SELECT * FROM ({VALID_ROWS})
        QUALIFY row_number() OVER (PARTITION BY coin_id, date
                                   ORDER BY arrival_seq DESC, response DESC) = 1) l
      ON r.coin_id = l.coin_id AND r.date = l.date)
"""

INSERT_IF_ABSENT_SQL = f"""
SELECT l.coin_id, l.date, l.price, l.response
FROM (SELECT * FROM ({VALID_ROWS})
      QUALIFY row_number() OVER (PARTITION BY coin_id, date
                                 ORDER BY arrival_seq, response) = 1) l
ANTI JOIN coin_raw r ON r.coin_id = l.coin_id AND r.date = l.date
"""

BACKFILL_DATE_SPINE_SQL = BACKFILL_SPINE

BACKFILL_REQUEST_REJECTS_SQL = f"""
SELECT request_id, reason FROM ({REQUESTS_CLASSIFIED}) WHERE reason IS NOT NULL
"""

HISTORY_REQUEST_PLAN_SQL = f"""
SELECT coin_id, date,
       'https://vendor.example.test/coins/' || coin_id || '/history?date='
           || strftime(date, '%d-%m-%Y') AS url
FROM (SELECT DISTINCT coin_id, date FROM ({BACKFILL_SPINE}))
"""

DONE_KEYS = f"""
SELECT coin_id, date FROM coin_raw
UNION SELECT coin_id, date FROM snapshot_landing WHERE {VALID_LANDING}
"""

BACKFILL_PROGRESS_SQL = f"""
SELECT request_id, s.coin_id, count(*) AS n_days, count(k.done) AS n_done,
       count(*) = count(k.done) AS complete,
       min(CASE WHEN k.done IS NULL THEN s.date END) AS first_open_date
FROM ({BACKFILL_SPINE}) s
LEFT JOIN (SELECT coin_id, date, true AS done FROM ({DONE_KEYS})) k
  ON k.coin_id = s.coin_id AND k.date = s.date
GROUP BY request_id, s.coin_id
"""

MISSING_SNAPSHOTS_SQL = f"""
SELECT p.coin_id, p.date, coalesce(a.n, 0) AS n_attempts
FROM (SELECT DISTINCT coin_id, date FROM ({BACKFILL_SPINE})) p
ANTI JOIN ({DONE_KEYS}) k ON k.coin_id = p.coin_id AND k.date = p.date
LEFT JOIN (SELECT coin_id, date, count(*) AS n FROM snapshot_landing GROUP BY ALL) a
  ON a.coin_id = p.coin_id AND a.date = p.date
"""

DAILY_LOAD_JOB_SQL = f"""
SELECT coin_id, date, price, response FROM coin_raw
UNION ALL
{INSERT_IF_ABSENT_SQL}
"""

MONTHLY_ROLLUP_REBUILD_SQL = MONTHLY_MIN_MAX_SQL

TOUCHED_MONTHS = f"""
SELECT DISTINCT coin_id, {MONTH} AS year_month FROM snapshot_landing WHERE {VALID_LANDING}
"""

MONTHLY_ROLLUP_UPSERT_SQL = f"""
WITH daily AS ({DAILY_LOAD_JOB_SQL}),
touched AS ({TOUCHED_MONTHS})
SELECT a.* FROM coin_aggregated a
ANTI JOIN touched t ON t.coin_id = a.coin_id AND t.year_month = a.year_month
UNION ALL
SELECT t.coin_id, t.year_month, max({CLEAN_PRICE.replace('price', 'd.price')}) AS max_price,
       min({CLEAN_PRICE.replace('price', 'd.price')}) AS min_price
FROM touched t
LEFT JOIN daily d ON d.coin_id = t.coin_id AND CAST(date_trunc('month', d.date) AS DATE) = t.year_month
GROUP BY t.coin_id, t.year_month
"""

DELETE_BY_KEY_SQL = f"""
SELECT a.* FROM coin_aggregated a
ANTI JOIN (SELECT DISTINCT coin_id, {MONTH} AS year_month FROM snapshot_landing
           WHERE status = 200 AND coin_id IS NOT NULL AND date IS NOT NULL
             AND {MONTH} = DATE '2023-06-01') k
  ON k.coin_id = a.coin_id AND k.year_month = a.year_month
"""

TABLE_APPEND_SINK_SQL = """
SELECT * FROM coin_aggregated UNION ALL SELECT * FROM coin_aggregated
"""

SQL_QUERY_SOURCE_SQL = """
SELECT coin_id, date, price FROM coin_raw WHERE date >= DATE '2023-01-01'
"""

LAND_SNAPSHOTS_SQL = """
SELECT coin_id, date, response, arrival_seq FROM snapshot_landing
WHERE status = 200 AND coin_id IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY coin_id, date
                           ORDER BY arrival_seq DESC, response DESC NULLS LAST) = 1
"""

PRICE_VERSIONS_SQL = f"""
SELECT coin_id, date, CAST(row_number() OVER w AS INTEGER) AS version, price,
       arrival_seq AS valid_from, lead(arrival_seq) OVER w AS valid_to
FROM (SELECT *, lag(price) OVER (PARTITION BY coin_id, date ORDER BY arrival_seq) AS before
      FROM (SELECT * FROM ({VALID_ROWS})
            QUALIFY row_number() OVER (PARTITION BY coin_id, date, arrival_seq ORDER BY response DESC) = 1))
WHERE before IS NULL OR before <> price
WINDOW w AS (PARTITION BY coin_id, date ORDER BY arrival_seq)
"""

MARKET_OVERVIEW_SQL = f"""
WITH fields AS ({EXTRACT_MARKET_FIELDS_SQL}),
days AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM coin_raw),
coins AS (SELECT coin_id, max(date) AS last_day FROM coin_raw GROUP BY coin_id),
held AS (SELECT p.date, p.coin_id, c.market_cap
         FROM (SELECT date, coin_id FROM days, coins WHERE date <= last_day) p
         ASOF JOIN (SELECT * FROM fields WHERE market_cap IS NOT NULL) c
         ON p.coin_id = c.coin_id AND p.date >= c.date),
caps AS (SELECT date, count(*) AS n, sum(market_cap) AS total, max(market_cap) AS top FROM held GROUP BY date),
leaders AS (SELECT date, min(coin_id) AS coin_id FROM held JOIN caps USING (date) WHERE market_cap = top GROUP BY date),
volumes AS (SELECT date, sum(volume) AS total FROM fields GROUP BY date)
SELECT d.date, coalesce(c.n, 0) AS n_coins, c.total AS total_market_cap, v.total AS total_volume,
       l.coin_id AS top_coin_id, CASE WHEN c.total <> 0 THEN c.top / c.total END AS top_share
FROM days d LEFT JOIN caps c USING (date) LEFT JOIN leaders l USING (date) LEFT JOIN volumes v USING (date)
"""

STREAM_DAILY_LOAD_JOB_SQL = f"""
SELECT 'coin_raw' AS table_name, count(*) AS n_rows, count(DISTINCT (coin_id, date)) AS n_keys
FROM ({DAILY_LOAD_JOB_SQL})
UNION ALL SELECT 'coin_aggregated', count(*), count(DISTINCT (coin_id, year_month)) FROM ({MONTHLY_ROLLUP_UPSERT_SQL})
UNION ALL SELECT 'load_rejects', count(*), count(DISTINCT (coin_id, date)) FROM ({LOAD_REJECTS_SQL})
"""

FINITE_PRICE = "(CASE WHEN isfinite(price) THEN price END)"

DROP_STRATEGY_BACKTEST_SQL = f"""
WITH r AS (SELECT coin_id, date, {FINITE_PRICE} AS p FROM coin_raw),
s AS (SELECT *, coalesce(p < lag(p) OVER w, false) AS fell, lead(p) OVER w AS later, lead(date) OVER w AS sold
      FROM r WINDOW w AS (PARTITION BY coin_id ORDER BY date)),
t AS (SELECT *, fell AND lag(fell) OVER w AND lag(fell, 2) OVER w AS chosen FROM s WINDOW w AS (PARTITION BY coin_id ORDER BY date)),
d AS (SELECT sold AS date, count(*) FILTER (chosen) AS n_trades, sum(later / p - 1) FILTER (chosen) AS profit,
             count(*) FILTER (chosen) * avg(later / p - 1) AS usual_profit
      FROM t WHERE p > 0 AND later IS NOT NULL GROUP BY sold HAVING count(*) FILTER (chosen) > 0)
SELECT *, sum(profit) OVER (ORDER BY date) AS total_profit, sum(usual_profit) OVER (ORDER BY date) AS total_usual_profit FROM d
"""

PRICE_RANGE_OUTLOOK_SQL = f"""
WITH r AS (SELECT coin_id, date, {FINITE_PRICE} AS p FROM coin_raw),
last AS (SELECT coin_id, max(date) AS day, arg_max(p, date) AS price FROM r WHERE p IS NOT NULL GROUP BY coin_id),
c AS (SELECT a.coin_id, CAST(b.date - a.date AS INTEGER) AS horizon, b.p / a.p AS change
      FROM r a JOIN r b ON a.coin_id = b.coin_id AND b.date BETWEEN a.date + 1 AND a.date + 30 WHERE a.p > 0 AND b.p IS NOT NULL)
SELECT c.coin_id, horizon, any_value(day) + horizon AS date, count(*) AS n_changes, any_value(price) * quantile_cont(change, 0.05) AS low,
       any_value(price) * quantile_cont(change, 0.5) AS middle, any_value(price) * quantile_cont(change, 0.95) AS high
FROM c JOIN last USING (coin_id) GROUP BY c.coin_id, horizon
"""

CO_MOVING_COINS_SQL = f"""
WITH r AS (SELECT coin_id, date, {FINITE_PRICE} AS p FROM coin_raw),
g AS (SELECT b.coin_id, b.date, b.p / a.p - 1 AS gain FROM r a JOIN r b ON a.coin_id = b.coin_id AND b.date = a.date + 1
      WHERE a.p > 0 AND b.p IS NOT NULL),
c AS (SELECT a.coin_id, b.coin_id AS other_id, corr(a.gain, b.gain) AS correlation, count(*) AS n_days
      FROM g a JOIN g b ON a.date = b.date AND a.coin_id <> b.coin_id GROUP BY ALL
      HAVING count(*) >= 90 AND min(a.gain) < max(a.gain) AND min(b.gain) < max(b.gain))
SELECT coin_id, row_number() OVER w AS rank, other_id, correlation, n_days FROM c
WINDOW w AS (PARTITION BY coin_id ORDER BY round(correlation, 12) DESC, other_id) QUALIFY rank <= 5
"""

UNKNOWN_COIN_IDS_SQL = r"""
WITH known AS (SELECT coin_id AS known_id FROM coin_raw UNION SELECT coin_id FROM snapshot_landing WHERE status = 200 AND coin_id IS NOT NULL),
asked AS (SELECT coin_id, count(*) FILTER (source = 1) AS n_requests, count(*) FILTER (source = 2) AS n_landings,
                 lower(regexp_replace(coin_id, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS plain
          FROM (SELECT coin_id, 1 AS source FROM backfill_requests UNION ALL SELECT coin_id, 2 FROM snapshot_landing)
          WHERE coin_id <> '' AND coin_id NOT IN (SELECT known_id FROM known) GROUP BY coin_id),
pairs AS (SELECT coin_id, known_id, levenshtein(plain, known_id) AS distance FROM asked, known),
best AS (SELECT coin_id, min(known_id) AS suggested_id, distance, count(*) AS n_candidates FROM pairs WHERE distance <= 2
         GROUP BY coin_id, distance QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY distance) = 1)
SELECT coin_id, n_requests, n_landings, suggested_id, distance, coalesce(n_candidates, 0) AS n_candidates FROM asked LEFT JOIN best USING (coin_id)
"""

GLITCH_REPAIR_JOB_SQL = f"""
WITH r AS (SELECT coin_id, date, {FINITE_PRICE} AS price FROM coin_raw),
u AS (SELECT *, median(price) OVER (PARTITION BY coin_id ORDER BY date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS usual_price FROM r),
s AS (SELECT * FROM u WHERE usual_price > 0 AND (price < usual_price / 2 OR price > usual_price * 2)),
l AS (SELECT s.coin_id, s.date, {USD_PRICE} AS new_price, arrival_seq, response FROM s JOIN snapshot_landing l USING (coin_id, date)
      WHERE status = 200 AND {USD_PRICE} BETWEEN usual_price / 2 AND usual_price * 2
      QUALIFY row_number() OVER (PARTITION BY s.coin_id, s.date ORDER BY arrival_seq DESC, response DESC) = 1)
SELECT s.coin_id, s.date, s.price, s.usual_price, l.new_price FROM s LEFT JOIN l USING (coin_id, date)
"""
