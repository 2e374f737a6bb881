"""What the jobs return, stated as DuckDB SQL over the landed tables.

Each constant is an independent statement of one job's result, written
directly against the landed tables registered as views under their names.
Tests run them on DuckDB and compare the rows with the Spark jobs as bags.
"""

from .flow import DECODED_BARS_SQL, FEATURES_SQL, LABELLED_SQL, UNDERLYING_CLOSES_SQL, WITH_EXPIRY_CLOSE_SQL

# The OCC symbol pattern, matched against the whole text.
OCC_RE = "O:([A-Z0-9]+)([0-9]{6})([CP])([0-9]{8})"

# Pieces of every distinct non-NULL bar symbol.
OCC_PARTS_SQL = f"""
SELECT ticker,
       CASE WHEN ok THEN regexp_extract(ticker, '^{OCC_RE}$', 1) END AS root,
       CASE WHEN ok THEN regexp_extract(ticker, '^{OCC_RE}$', 2) END AS yymmdd,
       CASE WHEN ok THEN regexp_extract(ticker, '^{OCC_RE}$', 3) END AS cp,
       CASE WHEN ok THEN regexp_extract(ticker, '^{OCC_RE}$', 4) END AS strike_raw
FROM (SELECT DISTINCT ticker, regexp_full_match(ticker, '{OCC_RE}') AS ok
      FROM day_bars WHERE ticker IS NOT NULL)
"""

OCC_STRIKE_SQL = f"""
SELECT ticker, CAST(strike_raw AS DOUBLE) / 1000.0 AS strike_price FROM ({OCC_PARTS_SQL})
"""

OCC_EXPIRATION_SQL = f"""
SELECT ticker,
       CAST(try_strptime(CASE WHEN CAST(substr(yymmdd, 1, 2) AS INTEGER) <= 69 THEN '20' ELSE '19' END || yymmdd,
                         '%Y%m%d') AS DATE) AS expiration_date
FROM ({OCC_PARTS_SQL})
"""

OCC_IS_CALL_SQL = f"""
SELECT ticker, CASE WHEN cp = 'C' THEN 1 ELSE 0 END AS option_is_call FROM ({OCC_PARTS_SQL})
"""

# Unit and divisor of an epoch by its magnitude.
_UNIT_CASE = """CASE WHEN window_start >= 100000000000000000 OR window_start <= -100000000000000000 THEN {ns}
                WHEN window_start >= 100000000000000 OR window_start <= -100000000000000 THEN {us}
                WHEN window_start >= 100000000000 OR window_start <= -100000000000 THEN {ms}
                ELSE {s} END"""

EPOCH_SECONDS_SQL = f"""
SELECT window_start,
       {_UNIT_CASE.format(ns="'ns'", us="'us'", ms="'ms'", s="'s'")} AS unit,
       window_start / CAST({_UNIT_CASE.format(ns=1000000000, us=1000000, ms=1000, s=1)} AS DOUBLE) AS seconds
FROM (SELECT DISTINCT window_start FROM day_bars)
"""

TRADE_DATE_SQL = f"""
SELECT window_start,
       DATE '1970-01-01' + CAST((secs - (((secs % 86400) + 86400) % 86400)) // 86400 AS INTEGER) AS trade_date
FROM (SELECT window_start, (window_start - (((window_start % d) + d) % d)) // d AS secs
      FROM (SELECT DISTINCT window_start,
                   {_UNIT_CASE.format(ns=1000000000, us=1000000, ms=1000, s=1)} AS d FROM day_bars))
"""

# Trade day named by a listed key.
_KEY_RE = r"(^|/)([0-9]{4})/([0-9]{2})/([0-9]{2}|[0-9]{4}-[0-9]{2}-[0-9]{2})\.csv\.gz$"
FILE_DATE_SQL = f"""
SELECT key, file_date,
       CASE WHEN file_date IS NOT NULL THEN strftime(file_date, '%Y-%m-%d') || '.csv.gz' END AS file_name
FROM (
  SELECT key,
         CASE WHEN regexp_matches(key, '{_KEY_RE}')
               AND (length(n) = 2 OR (substr(n, 1, 4) = y AND substr(n, 6, 2) = m))
              THEN CAST(try_strptime(y || m || (CASE WHEN length(n) = 10 THEN substr(n, 9, 2) ELSE n END), '%Y%m%d') AS DATE)
         END AS file_date
  FROM (SELECT key, regexp_extract(key, '{_KEY_RE}', 2) AS y, regexp_extract(key, '{_KEY_RE}', 3) AS m,
               regexp_extract(key, '{_KEY_RE}', 4) AS n FROM landing_objects)
)
"""

SCAN_DAY_BARS_SQL = """
SELECT ticker, volume, CASE WHEN isnan(close) THEN NULL ELSE close END AS close, window_start FROM day_bars
"""

PROJECT_BARS_SQL = """
SELECT ticker AS contract_symbol, volume, CASE WHEN isnan(close) THEN NULL ELSE close END AS option_close,
       window_start AS window_start_raw
FROM day_bars
"""

HOT_UNDERLYING_BARS_SQL = f"SELECT * FROM ({DECODED_BARS_SQL}) WHERE underlying_root IN ('QVX')"

TIME_TO_EXPIRY_SQL = f"""
SELECT contract_symbol, trade_date, expiration_date,
       CAST(date_diff('day', trade_date, expiration_date) AS INTEGER) AS days_to_expiry,
       CAST(date_diff('day', trade_date, expiration_date) AS DOUBLE) / 365.0 AS T_years
FROM ({DECODED_BARS_SQL})
"""

FIRST_CONTRACTS_SQL = f"""
SELECT trade_date, expiration_date, strike_price, contract_symbol, option_close, volume, window_start_raw
FROM ({DECODED_BARS_SQL})
ORDER BY trade_date NULLS FIRST, expiration_date NULLS FIRST, strike_price NULLS FIRST, contract_symbol NULLS FIRST,
         option_close NULLS FIRST, volume NULLS FIRST, window_start_raw NULLS FIRST
LIMIT 20
"""

PREV_CLOSE_SQL = """
SELECT root AS ticker, CASE WHEN isnan(c) THEN NULL ELSE c END AS prev_close FROM (
  SELECT root, results[1].c AS c,
         row_number() OVER (PARTITION BY root ORDER BY fetched_at DESC, request_id DESC) AS rn
  FROM prev_closes
) WHERE rn = 1
"""

TRADE_CLOSE_SQL = f"""
SELECT contract_symbol, trade_date, underlying_root, expiration_date, strike_price, underlying_close
FROM ({FEATURES_SQL})
"""

MONEYNESS_SQL = f"""
SELECT contract_symbol, trade_date, strike_price, underlying_close, moneyness FROM ({FEATURES_SQL})
"""

EXPIRY_CLOSE_SQL = f"""
SELECT contract_symbol, trade_date, underlying_root, expiration_date, strike_price, underlying_close,
       underlying_close_at_expiry
FROM ({WITH_EXPIRY_CLOSE_SQL})
"""

_LABELABLE = """contract_symbol, trade_date, underlying_root, expiration_date, option_is_call, strike_price,
       underlying_close, days_to_expiry, moneyness, underlying_close_at_expiry"""

LABELABLE_SQL = f"""
SELECT {_LABELABLE} FROM ({WITH_EXPIRY_CLOSE_SQL})
WHERE days_to_expiry >= 0 AND underlying_close IS NOT NULL AND underlying_close_at_expiry IS NOT NULL
"""

POSITIVE_PRICES_SQL = f"""
SELECT * FROM ({LABELABLE_SQL})
WHERE strike_price > 0 AND underlying_close > 0 AND underlying_close_at_expiry > 0
  AND NOT isnan(strike_price) AND NOT isnan(underlying_close) AND NOT isnan(underlying_close_at_expiry)
"""

LABEL_SQL = f"""
SELECT contract_symbol, trade_date, option_is_call, strike_price, underlying_close_at_expiry,
       CASE WHEN option_is_call = 1 AND underlying_close_at_expiry > strike_price THEN 1
            WHEN option_is_call = 0 AND underlying_close_at_expiry < strike_price THEN 1 ELSE 0 END AS label_expire_itm
FROM ({WITH_EXPIRY_CLOSE_SQL})
WHERE days_to_expiry >= 0 AND underlying_close IS NOT NULL AND underlying_close_at_expiry IS NOT NULL
"""

SPOT_CHECKS_SQL = f"""
SELECT contract_symbol, trade_date, option_is_call, strike_price, underlying_close_at_expiry, label_expire_itm,
       CASE WHEN option_is_call = 1 THEN 'call_otm' ELSE 'put_itm' END AS "case",
       CASE WHEN option_is_call = 1 THEN 0 ELSE 1 END AS expected_label
FROM ({LABELLED_SQL})
WHERE (option_is_call = 1 AND underlying_close_at_expiry <= strike_price)
   OR (option_is_call = 0 AND underlying_close_at_expiry < strike_price)
"""

# Rows complete in every model feature, the label and the trade date.
COMPLETE_ROWS_SQL = f"""
SELECT trade_date, option_is_call, strike_price, underlying_close, T_years, moneyness, volume, option_close,
       CAST(label_expire_itm AS INTEGER) AS label_expire_itm
FROM (SELECT *, CASE WHEN option_is_call = 1 AND underlying_close_at_expiry > strike_price THEN 1
                     WHEN option_is_call = 0 AND underlying_close_at_expiry < strike_price THEN 1 ELSE 0 END
                AS label_expire_itm
      FROM ({WITH_EXPIRY_CLOSE_SQL}))
WHERE trade_date IS NOT NULL AND option_is_call IS NOT NULL AND volume IS NOT NULL
  AND strike_price IS NOT NULL AND NOT isnan(strike_price)
  AND underlying_close IS NOT NULL AND NOT isnan(underlying_close)
  AND T_years IS NOT NULL AND NOT isnan(T_years)
  AND moneyness IS NOT NULL AND NOT isnan(moneyness)
  AND option_close IS NOT NULL AND NOT isnan(option_close)
"""

STAGE_ROW_COUNTS_SQL = f"""
SELECT 'raw' AS stage, count(*) AS n_rows FROM day_bars
UNION ALL SELECT 'decoded', count(*) FROM ({DECODED_BARS_SQL})
UNION ALL SELECT 'hot_underlying', count(*) FROM ({HOT_UNDERLYING_BARS_SQL})
UNION ALL SELECT 'features', count(*) FROM ({FEATURES_SQL})
UNION ALL SELECT 'labelled', count(*) FROM ({LABELLED_SQL})
"""

DISTINCT_TRADE_DATES_SQL = f"SELECT count(*) AS n_dates FROM (SELECT DISTINCT trade_date FROM ({DECODED_BARS_SQL}))"

ROWS_PER_TRADE_DATE_SQL = f"""
SELECT trade_date, count(*) AS n_rows FROM ({DECODED_BARS_SQL}) GROUP BY trade_date ORDER BY trade_date NULLS FIRST
"""

ROWS_PER_EXPIRATION_SQL = f"""
SELECT expiration_date, count(*) AS n_rows FROM ({DECODED_BARS_SQL})
GROUP BY expiration_date ORDER BY expiration_date NULLS FIRST
"""

ROWS_PER_UNDERLYING_SQL = f"""
SELECT underlying_root, count(*) AS n_rows FROM ({DECODED_BARS_SQL})
GROUP BY underlying_root ORDER BY underlying_root NULLS FIRST
"""

TRADE_DATE_SPAN_SQL = f"""
SELECT underlying_root, min(trade_date) AS min_date, max(trade_date) AS max_date
FROM ({DECODED_BARS_SQL}) WHERE underlying_root IS NOT NULL GROUP BY underlying_root
"""

_FAILED = "(underlying_root IS NULL OR underlying_root = '' OR expiration_date IS NULL OR strike_price IS NULL)"

PARSE_FAILURES_SQL = f"""
SELECT count(*) AS n_rows, count(*) FILTER (WHERE {_FAILED}) AS n_failed FROM ({DECODED_BARS_SQL})
"""

NEGATIVE_EXPIRY_SQL = f"""
SELECT (SELECT count(*) FROM ({FEATURES_SQL}) WHERE days_to_expiry < 0) AS n_negative,
       (SELECT count(*) FROM ({LABELLED_SQL}) WHERE days_to_expiry < 0) AS n_negative_labelled
"""

DECODE_QUALITY_SQL = f"""
SELECT count(*) AS n_rows, count(*) FILTER (WHERE {_FAILED}) AS n_failed,
       count(DISTINCT trade_date) + max(CASE WHEN trade_date IS NULL THEN 1 ELSE 0 END) AS n_trade_dates,
       count(DISTINCT underlying_root) AS n_roots,
       min(trade_date) AS first_trade_date, max(trade_date) AS last_trade_date
FROM ({DECODED_BARS_SQL})
"""

LABELLED_QUALITY_SQL = f"""
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE days_to_expiry < 0) AS n_negative_expiry,
       count(*) FILTER (WHERE ((option_is_call = 1 AND underlying_close_at_expiry <= strike_price AND label_expire_itm <> 0)
                            OR (option_is_call = 0 AND underlying_close_at_expiry < strike_price AND label_expire_itm <> 1)))
         AS n_spot_violations,
       count(*) FILTER (WHERE label_expire_itm = 1) AS n_pos,
       count(*) FILTER (WHERE label_expire_itm = 0) AS n_neg,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE round(count(*) FILTER (WHERE label_expire_itm = 1) / CAST(count(*) AS DOUBLE), 3) END AS pos_rate,
       count(*) FILTER (WHERE moneyness IS NULL) AS n_null_moneyness
FROM ({LABELLED_SQL})
"""

CLASS_BALANCE_SQL = f"""
SELECT label_expire_itm, n_rows,
       sum(n_rows) OVER () AS total,
       sum(CASE WHEN label_expire_itm = 1 THEN n_rows ELSE 0 END) OVER () AS pos,
       sum(CASE WHEN label_expire_itm = 0 THEN n_rows ELSE 0 END) OVER () AS neg,
       round(sum(CASE WHEN label_expire_itm = 1 THEN n_rows ELSE 0 END) OVER () / CAST(sum(n_rows) OVER () AS DOUBLE), 3)
         AS pos_rate
FROM (SELECT label_expire_itm, count(*) AS n_rows FROM ({LABELLED_SQL}) GROUP BY label_expire_itm)
"""

NULL_COUNTS_SQL = f"""
SELECT count(*) FILTER (WHERE contract_symbol IS NULL) AS n_null_contract_symbol,
       count(*) FILTER (WHERE trade_date IS NULL) AS n_null_trade_date,
       count(*) FILTER (WHERE expiration_date IS NULL) AS n_null_expiration_date,
       count(*) FILTER (WHERE strike_price IS NULL) AS n_null_strike_price,
       count(*) FILTER (WHERE underlying_close IS NULL) AS n_null_underlying_close,
       count(*) FILTER (WHERE T_years IS NULL) AS n_null_T_years,
       count(*) FILTER (WHERE moneyness IS NULL) AS n_null_moneyness,
       count(*) FILTER (WHERE underlying_close_at_expiry IS NULL) AS n_null_underlying_close_at_expiry,
       count(*) FILTER (WHERE label_expire_itm IS NULL) AS n_null_label_expire_itm
FROM ({LABELLED_SQL})
"""

ITM_RATE_BY_MONEYNESS_BUCKET_SQL = f"""
SELECT option_is_call, CAST(floor(moneyness / 0.05) AS BIGINT) AS bucket, count(*) AS n_rows,
       count(*) FILTER (WHERE label_expire_itm = 1) AS n_itm,
       count(*) FILTER (WHERE label_expire_itm = 1) / CAST(count(*) AS DOUBLE) AS itm_rate
FROM ({LABELLED_SQL}) WHERE moneyness IS NOT NULL
GROUP BY ALL
"""

ITM_RATE_BY_DAYS_TO_EXPIRY_SQL = f"""
SELECT option_is_call, days_to_expiry, count(*) AS n_rows,
       count(*) FILTER (WHERE label_expire_itm = 1) AS n_itm,
       count(*) FILTER (WHERE label_expire_itm = 1) / CAST(count(*) AS DOUBLE) AS itm_rate,
       avg(moneyness) AS avg_moneyness
FROM ({LABELLED_SQL})
GROUP BY ALL
"""

DAILY_VOLUME_BY_ROOT_SQL = f"""
SELECT underlying_root, trade_date, n_bars, call_volume, put_volume, call_volume + put_volume AS total_volume FROM (
  SELECT underlying_root, trade_date, count(*) AS n_bars,
         CAST(coalesce(sum(volume) FILTER (WHERE option_is_call = 1), 0) AS BIGINT) AS call_volume,
         CAST(coalesce(sum(volume) FILTER (WHERE option_is_call = 0), 0) AS BIGINT) AS put_volume
  FROM ({DECODED_BARS_SQL}) WHERE underlying_root IS NOT NULL AND trade_date IS NOT NULL
  GROUP BY ALL
)
"""

ACTIVE_CONTRACTS_BY_DAY_SQL = f"""
SELECT underlying_root, trade_date, count(DISTINCT contract_symbol) AS n_contracts
FROM ({DECODED_BARS_SQL}) WHERE underlying_root IS NOT NULL AND trade_date IS NOT NULL
GROUP BY ALL
"""

CLOSE_COVERAGE_BY_ROOT_SQL = f"""
SELECT d.underlying_root,
       count(DISTINCT d.trade_date) AS n_days,
       count(DISTINCT CASE WHEN c.underlying_close IS NOT NULL THEN d.trade_date END) AS n_days_with_close,
       count(*) AS n_bars,
       count(*) FILTER (WHERE c.underlying_close IS NULL) AS n_bars_without_close
FROM ({DECODED_BARS_SQL}) d
LEFT JOIN ({UNDERLYING_CLOSES_SQL}) c ON c.underlying_root = d.underlying_root AND c.trade_date = d.trade_date
WHERE d.underlying_root IS NOT NULL
GROUP BY d.underlying_root
"""

DUPLICATE_BAR_ROWS_SQL = """
SELECT source_key, ticker, volume, open, close, high, low, window_start, transactions, count(*) AS n_copies
FROM day_bars GROUP BY ALL HAVING count(*) >= 2
"""

_FILE_DAY = f"""(SELECT key AS source_key, file_date FROM ({FILE_DATE_SQL.replace('FROM landing_objects',
    'FROM (SELECT DISTINCT source_key AS key FROM day_bars)')}))"""

LATE_BARS_BY_FILE_SQL = f"""
SELECT b.source_key, any_value(f.file_date) AS file_date, count(*) AS n_rows,
       count(*) FILTER (WHERE b.trade_date < f.file_date) AS n_late,
       count(*) FILTER (WHERE b.trade_date > f.file_date) AS n_early,
       CAST(max(CASE WHEN b.trade_date < f.file_date THEN date_diff('day', b.trade_date, f.file_date) END) AS INTEGER)
         AS max_lag_days
FROM (SELECT source_key, t.trade_date FROM day_bars JOIN ({TRADE_DATE_SQL}) t USING (window_start)) b
JOIN {_FILE_DAY} f USING (source_key)
GROUP BY b.source_key
"""

EPOCH_UNIT_MIX_SQL = f"""
SELECT source_key, {_UNIT_CASE.format(ns="'ns'", us="'us'", ms="'ms'", s="'s'")} AS unit, count(*) AS n_rows
FROM day_bars GROUP BY ALL
"""

CONTRACT_SUMMARY_SQL = f"""
WITH d AS (SELECT * FROM ({DECODED_BARS_SQL})
           WHERE underlying_root IS NOT NULL AND expiration_date IS NOT NULL AND strike_price IS NOT NULL),
     last AS (SELECT contract_symbol, max(trade_date) AS last_day FROM d GROUP BY contract_symbol)
SELECT contract_symbol, any_value(underlying_root) AS underlying_root, any_value(expiration_date) AS expiration_date,
       any_value(option_is_call) AS option_is_call, any_value(strike_price) AS strike_price,
       min(trade_date) AS first_trade_date, max(trade_date) AS last_trade_date, count(*) AS n_bars,
       CAST(coalesce(sum(volume), 0) AS BIGINT) AS total_volume,
       max(option_close) FILTER (WHERE trade_date = last_day) AS last_close
FROM d JOIN last USING (contract_symbol)
GROUP BY contract_symbol
"""

SCAN_OPTION_SNAPSHOT_SQL = """
SELECT root AS ticker, item.details.ticker AS contract_symbol, item.details.expiration_date AS expiration_date,
       item.details.type AS option_type_raw, item.details.strike_price AS strike_price,
       item.underlying_price AS underlying_price, item.last_quote.bid AS last_quote_bid,
       item.last_quote.ask AS last_quote_ask, item.details.volume AS volume,
       item.details.open_interest AS open_interest
FROM (SELECT root, unnest(results) AS item FROM chain_snapshots)
WHERE item IS NOT NULL
"""

_NUM = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _num(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, {_NUM}) THEN TRY_CAST({c} AS DOUBLE) END AS {c}"


COERCED_SNAPSHOT_SQL = f"""
SELECT ticker, contract_symbol, expiration_date, option_type_raw,
       {_num('strike_price')}, {_num('underlying_price')}, {_num('last_quote_bid')}, {_num('last_quote_ask')},
       {_num('volume')}, {_num('open_interest')}
FROM ({SCAN_OPTION_SNAPSHOT_SQL})
"""

FILLED_COUNTS_SQL = f"""
SELECT ticker, contract_symbol, CAST(trunc(coalesce(volume, 0)) AS BIGINT) AS volume,
       CAST(trunc(coalesce(open_interest, 0)) AS BIGINT) AS open_interest
FROM ({COERCED_SNAPSHOT_SQL})
"""

BACKFILLED_PRICE_SQL = f"""
SELECT s.ticker, s.contract_symbol, coalesce(s.underlying_price, p.prev_close) AS underlying_price
FROM ({COERCED_SNAPSHOT_SQL}) s LEFT JOIN ({PREV_CLOSE_SQL}) p USING (ticker)
"""

_TYPE_FROM_SYMBOL = """coalesce(option_type_raw,
         CASE WHEN length(contract_symbol) >= 9 THEN
              CASE substr(contract_symbol, length(contract_symbol) - 8, 1) WHEN 'C' THEN 'call' WHEN 'P' THEN 'put' END
         END)"""

OPTION_TYPE_SQL = f"""
SELECT ticker, contract_symbol, option_type_raw, {_TYPE_FROM_SYMBOL} AS option_type FROM ({SCAN_OPTION_SNAPSHOT_SQL})
"""

CLEAN_SNAPSHOT_SQL = f"""
SELECT s.ticker, s.contract_symbol, s.expiration_date, s.option_type_raw, {_TYPE_FROM_SYMBOL} AS option_type,
       s.strike_price, coalesce(s.underlying_price, p.prev_close) AS underlying_price,
       s.last_quote_bid, s.last_quote_ask,
       CAST(trunc(coalesce(s.volume, 0)) AS BIGINT) AS volume,
       CAST(trunc(coalesce(s.open_interest, 0)) AS BIGINT) AS open_interest
FROM ({COERCED_SNAPSHOT_SQL}) s LEFT JOIN ({PREV_CLOSE_SQL}) p USING (ticker)
"""

SNAPSHOT_SPREAD_BY_ROOT_SQL = f"""
SELECT ticker, option_type, count(*) AS n_contracts,
       count(*) FILTER (WHERE q) AS n_quoted,
       avg(CASE WHEN q THEN last_quote_ask - last_quote_bid END) AS avg_spread,
       CAST(sum(open_interest) AS BIGINT) AS total_open_interest,
       CAST(sum(volume) AS BIGINT) AS total_volume
FROM (SELECT *, coalesce(last_quote_bid IS NOT NULL AND last_quote_ask IS NOT NULL
                         AND last_quote_ask >= last_quote_bid, false) AS q
      FROM ({CLEAN_SNAPSHOT_SQL}))
GROUP BY ALL
"""

FILE_MANIFEST_SQL = r"""
SELECT key, size_bytes FROM landing_objects
WHERE regexp_matches(key, '(^|/)[0-9]{4}/[0-9]{2}/[^/]+\.csv\.gz$') AND size_bytes > 0
"""

PENDING_FILES_SQL = f"""
SELECT file_date, min(key) AS source_key, strftime(file_date, '%Y-%m-%d') || '.csv.gz' AS file_name
FROM ({FILE_DATE_SQL}) f JOIN landing_objects USING (key)
WHERE file_date IS NOT NULL AND size_bytes > 0
  AND file_date NOT IN (SELECT file_date FROM loaded_days WHERE file_date IS NOT NULL)
GROUP BY file_date
"""

# Days to load, with the bars of the key chosen for each.
DAY_LOADS_SQL = f"""
SELECT file_date, p.source_key, count(b.source_key) AS n_bars
FROM ({PENDING_FILES_SQL}) p LEFT JOIN day_bars b ON b.source_key = p.source_key
GROUP BY file_date, p.source_key
"""

# Trade days in any of four sources, with what each has for them.
_BAR_KEY_DATE_SQL = FILE_DATE_SQL.replace("landing_objects", "(SELECT DISTINCT source_key AS key FROM day_bars)")
RECONCILE_TRADE_DAYS_SQL = f"""
SELECT trade_day, CAST(sum(f) AS BIGINT) AS n_files, CAST(sum(e) AS BIGINT) AS n_empty_files, CAST(sum(l) AS BIGINT) AS n_loads,
       CAST(sum(b) AS BIGINT) AS n_bars, CAST(sum(c) AS BIGINT) AS n_closes
FROM (
  SELECT d.file_date AS trade_day, CASE WHEN size_bytes > 0 THEN 1 ELSE 0 END AS f, CASE WHEN size_bytes > 0 THEN 0 ELSE 1 END AS e, 0 AS l, 0 AS b, 0 AS c
  FROM landing_objects o JOIN (SELECT DISTINCT key, file_date FROM ({FILE_DATE_SQL})) d ON d.key IS NOT DISTINCT FROM o.key
  UNION ALL SELECT file_date, 0, 0, count(DISTINCT run_id), 0, 0 FROM loaded_days WHERE file_date IS NOT NULL GROUP BY file_date
  UNION ALL SELECT d.file_date, 0, 0, 0, count(*), 0
  FROM day_bars JOIN ({_BAR_KEY_DATE_SQL}) d ON d.key IS NOT DISTINCT FROM source_key GROUP BY d.file_date
  UNION ALL SELECT trade_date, 0, 0, 0, 0, count(*) FROM ({UNDERLYING_CLOSES_SQL}) GROUP BY trade_date
)
GROUP BY trade_day
"""

# Labels of each underlying set against its unadjusted closes.
_UNADJUSTED_CLOSES_SQL = UNDERLYING_CLOSES_SQL.replace("WHERE adjusted AND", "WHERE NOT adjusted AND")
LABEL_SPLIT_EXPOSURE_SQL = f"""
SELECT l.underlying_root, count(*) AS n_rows, count(u.underlying_close) AS n_checked,
       count(*) FILTER (u.underlying_close <> l.underlying_close_at_expiry) AS n_differs,
       count(*) FILTER (u.underlying_close IS NOT NULL AND label_expire_itm <>
         CASE WHEN option_is_call = 1 AND u.underlying_close > strike_price THEN 1
              WHEN option_is_call = 0 AND u.underlying_close < strike_price THEN 1 ELSE 0 END) AS n_changed
FROM ({LABELLED_SQL}) l LEFT JOIN ({_UNADJUSTED_CLOSES_SQL}) u
  ON u.underlying_root = l.underlying_root AND u.trade_date = l.expiration_date
GROUP BY l.underlying_root
"""

# Closes by put-call parity at 4% interest, beside the landed ones.
INFERRED_CLOSES_SQL = f"""
WITH bars AS (
  SELECT DISTINCT contract_symbol, underlying_root, trade_date, expiration_date, strike_price, option_is_call, option_close, T_years, underlying_close
  FROM ({FEATURES_SQL}) WHERE days_to_expiry >= 0 AND strike_price IS NOT NULL AND isfinite(option_close)
)
SELECT c.underlying_root, c.trade_date, count(*) AS n_pairs,
       median(c.option_close - p.option_close + c.strike_price * exp(-0.04 * c.T_years)) AS inferred_close,
       any_value(c.underlying_close) AS underlying_close
FROM bars c JOIN bars p USING (underlying_root, trade_date, expiration_date, strike_price)
WHERE c.option_is_call = 1 AND p.option_is_call = 0
GROUP BY c.underlying_root, c.trade_date
"""

# What arrived of each feed for each underlying.
RESPONSE_ARRIVALS_SQL = " UNION ALL ".join(
    f"""
SELECT '{feed}' AS feed, root, count(*) AS n_responses, count(*) FILTER (results IS NULL OR len(results) = 0) AS n_empty,
       CAST(coalesce(sum(len(list_filter(results, lambda x: x IS NOT NULL))), 0) AS BIGINT) AS n_items
FROM {feed} GROUP BY root
"""
    for feed in ("underlying_aggs", "prev_closes", "chain_snapshots")
)


# --- Model preparation and the signed-moneyness baseline -------------------------

# Labelled rows with every model feature, the label and the trade date present.
MODEL_ROWS_SQL = f"""
SELECT trade_date, expiration_date, option_is_call, strike_price, underlying_close, T_years, moneyness,
       volume, option_close, CAST(label_expire_itm AS INTEGER) AS label
FROM ({LABELLED_SQL})
WHERE trade_date IS NOT NULL AND label_expire_itm IS NOT NULL AND option_is_call IS NOT NULL AND volume IS NOT NULL
  AND strike_price IS NOT NULL AND NOT isnan(strike_price)
  AND underlying_close IS NOT NULL AND NOT isnan(underlying_close)
  AND T_years IS NOT NULL AND NOT isnan(T_years)
  AND moneyness IS NOT NULL AND NOT isnan(moneyness)
  AND option_close IS NOT NULL AND NOT isnan(option_close)
"""

# Model rows as the seven-double feature vector.
MODEL_FEATURES_SQL = f"""
SELECT trade_date,
       [CAST(option_is_call AS DOUBLE), strike_price, underlying_close, T_years, moneyness,
        CAST(volume AS DOUBLE), option_close] AS features,
       label
FROM ({MODEL_ROWS_SQL})
"""

# Model rows tagged train (on or before the cutoff date) or test.
SPLIT_ROWS_SQL = f"""
WITH m AS ({MODEL_ROWS_SQL}),
d AS (SELECT DISTINCT trade_date FROM m),
r AS (SELECT trade_date, row_number() OVER (ORDER BY trade_date) - 1 AS idx, count(*) OVER () AS n FROM d),
c AS (SELECT trade_date AS cutoff_date FROM r WHERE idx = floor(0.8 * n))
SELECT m.*, CASE WHEN m.trade_date <= c.cutoff_date THEN 'train' ELSE 'test' END AS split, c.cutoff_date
FROM m, c
"""

CHRONOLOGICAL_SPLIT_SQL = f"""
SELECT split, count(*) AS n_rows, count_if(label = 1) AS n_pos, min(trade_date) AS first_date,
       max(trade_date) AS last_date, any_value(cutoff_date) AS cutoff_date
FROM ({SPLIT_ROWS_SQL}) GROUP BY split
"""

PURGED_SPLIT_SQL = f"""
SELECT split, count_if(NOT leak) AS n_rows, count_if(NOT leak AND label = 1) AS n_pos,
       count_if(leak) AS n_dropped, any_value(cutoff_date) AS cutoff_date
FROM (SELECT *, coalesce(split = 'train' AND expiration_date > cutoff_date, false) AS leak
      FROM ({SPLIT_ROWS_SQL}))
GROUP BY split
"""

CLASS_WEIGHTS_SQL = f"""
WITH c AS (SELECT count_if(label = 1) AS pos, count_if(label = 0) AS neg
           FROM ({SPLIT_ROWS_SQL}) WHERE split = 'train')
SELECT 0 AS label, neg AS n_rows, 1.0::DOUBLE AS weight FROM c WHERE neg > 0
UNION ALL
SELECT 1, pos, neg / greatest(pos, 1)::DOUBLE FROM c WHERE pos > 0
"""

# Every row z-scored with the training rows' mean and population deviation.
STANDARDIZE_SQL = f"""
WITH f AS (SELECT split, label,
                  [CAST(option_is_call AS DOUBLE), strike_price, underlying_close, T_years, moneyness,
                   CAST(volume AS DOUBLE), option_close] AS x
           FROM ({SPLIT_ROWS_SQL})),
s AS (SELECT {", ".join(f"avg(x[{i}]) AS m{i}, CASE WHEN stddev_pop(x[{i}]) = 0 THEN 1 ELSE stddev_pop(x[{i}]) END AS s{i}" for i in range(1, 8))}
      FROM f WHERE split = 'train')
SELECT split, [{", ".join(f"(x[{i}] - m{i}) / s{i}" for i in range(1, 8))}] AS scaled, label
FROM f, s
"""

# Test rows scored by moneyness for calls and its negative for puts.
BASELINE_SCORED_SQL = f"""
SELECT label, CASE WHEN option_is_call = 1 THEN moneyness ELSE -moneyness END AS score
FROM ({SPLIT_ROWS_SQL}) WHERE split = 'test'
"""

ROC_AUC_SQL = f"""
WITH per AS (SELECT score, count_if(label = 1) AS pos, count_if(label = 0) AS neg
             FROM ({BASELINE_SCORED_SQL}) GROUP BY score),
cum AS (SELECT pos, neg,
               coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
        FROM per)
SELECT CAST(coalesce(sum(pos), 0) AS BIGINT) AS n_pos, CAST(coalesce(sum(neg), 0) AS BIGINT) AS n_neg,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (below + 0.5 * neg)) / (sum(pos)::DOUBLE * sum(neg)::DOUBLE)
            ELSE 'NaN'::DOUBLE END AS auc
FROM cum
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH c AS (SELECT count_if(label = 1 AND pred = 1)::DOUBLE AS tp, count_if(label = 0 AND pred = 1)::DOUBLE AS fp,
                  count_if(label = 1 AND pred = 0)::DOUBLE AS fn, count_if(label = 0 AND pred = 0)::DOUBLE AS tn
           FROM (SELECT label, CASE WHEN score >= 0 THEN 1 ELSE 0 END AS pred FROM ({BASELINE_SCORED_SQL}))),
k AS (SELECT *, tp + fp + fn + tn AS n, tp + fn AS s1, tn + fp AS s0,
             CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1,
             CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0,
             CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0
      FROM c),
f AS (SELECT *, CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1,
                CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f0
      FROM k)
SELECT '0' AS row_name, round(p0, 3) AS precision, round(r0, 3) AS recall, round(f0, 3) AS f1, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT '1', round(p1, 3), round(r1, 3), round(f1, 3), CAST(s1 AS BIGINT) FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, round(CASE WHEN n > 0 THEN (tp + tn) / n ELSE 0 END, 3), CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'macro avg', round((p0 + p1) / 2, 3), round((r0 + r1) / 2, 3), round((f0 + f1) / 2, 3), CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'weighted avg',
       round(CASE WHEN n > 0 THEN (p0 * s0 + p1 * s1) / n ELSE 0 END, 3),
       round(CASE WHEN n > 0 THEN (r0 * s0 + r1 * s1) / n ELSE 0 END, 3),
       round(CASE WHEN n > 0 THEN (f0 * s0 + f1 * s1) / n ELSE 0 END, 3),
       CAST(n AS BIGINT) FROM f
"""
