"""DuckDB statements of what the jobs return, used to test them.

Each constant is one statement over the landing tables registered as views
under their own names (quote_ticks, quote_pages, refined_objects,
sector_rows). They state the results in plain SQL, independently of the
Spark plans.
"""

VALID_TICKS = r"""
valid AS (
  SELECT source_file, row_index, codigo AS ticker, ts, CAST(ts AS DATE) AS trade_date,
         price, loaded_at
  FROM (SELECT *, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
                  THEN try_strptime(replace(date, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts
        FROM quote_ticks) r
  WHERE ts IS NOT NULL AND codigo IS NOT NULL)"""

_MOVES = """
moves AS (
  SELECT ticker, trade_date,
         first(price ORDER BY ts, price NULLS FIRST) AS open_price,
         last(price ORDER BY ts, price NULLS FIRST) AS close_price
  FROM valid GROUP BY ticker, trade_date),
moves_pct AS (
  SELECT *, round((close_price - open_price) * 100 / nullif(open_price, 0), 2) + 0.0 AS change_pct
  FROM moves)"""

_STATS = """
stats AS (
  SELECT ticker, trade_date, strftime(trade_date, '%A') AS weekday, count(*) AS n_readings,
         min(price) AS price_min, max(price) AS price_max, avg(price) AS price_mean,
         quantile_cont(price, 0.5) AS price_median, stddev_samp(price) AS price_std,
         first(price ORDER BY ts, price NULLS FIRST) AS open_price,
         last(price ORDER BY ts, price NULLS FIRST) AS close_price
  FROM batch GROUP BY ticker, trade_date)"""

_CHANGE = "round((close_price - open_price) * 100 / nullif(open_price, 0), 2) + 0.0 AS change_pct"

_PROCESSED = r"""
done AS (
  SELECT DISTINCT TRY_CAST(c AS DATE) AS trade_date
  FROM (SELECT regexp_extract(object_key, 'data=([^/]*)', 1) AS c FROM refined_objects
        WHERE starts_with(object_key, 'refined/daily_bars/') AND contains(object_key, 'data='))
  WHERE regexp_full_match(c, '\d{4}-\d{2}-\d{2}') AND TRY_CAST(c AS DATE) IS NOT NULL)"""

DAILY_MOVES = f"""WITH {VALID_TICKS}, {_MOVES}
SELECT ticker, trade_date, open_price, close_price, change_pct FROM moves_pct"""

# The maintained fact: all valid ticks, calendar-week columns.
DAILY_BARS_CALENDAR = f"""WITH {VALID_TICKS}, batch AS (SELECT * FROM valid), {_STATS}
SELECT ticker, trade_date, weekday, n_readings, price_min, price_max, price_mean, price_median,
       price_std, open_price, close_price, {_CHANGE},
       CAST(weekofyear(trade_date) AS INTEGER) AS week_no,
       min(price_min) OVER (PARTITION BY ticker, date_trunc('week', trade_date)) AS week_min,
       max(price_max) OVER (PARTITION BY ticker, date_trunc('week', trade_date)) AS week_max
FROM stats"""

# One first-write-wins run over every landed tick: days already refined are
# skipped and weeks are weekday ordinals within the batch.
REFINED_BATCH_ORDINAL = f"""WITH {VALID_TICKS}, {_PROCESSED},
batch AS (SELECT * FROM valid WHERE trade_date NOT IN (SELECT trade_date FROM done)), {_STATS},
numbered AS (SELECT *, CAST(row_number() OVER (PARTITION BY ticker, weekday ORDER BY trade_date)
                            AS INTEGER) AS week_no FROM stats)
SELECT ticker, trade_date, weekday, n_readings, price_min, price_max, price_mean, price_median,
       price_std, open_price, close_price, {_CHANGE}, week_no,
       min(price_min) OVER (PARTITION BY ticker, week_no) AS week_min,
       max(price_max) OVER (PARTITION BY ticker, week_no) AS week_max
FROM numbered"""

REFINED_BATCH_CALENDAR = f"""WITH {VALID_TICKS}, {_PROCESSED},
batch AS (SELECT * FROM valid WHERE trade_date NOT IN (SELECT trade_date FROM done)), {_STATS}
SELECT ticker, trade_date, weekday, n_readings, price_min, price_max, price_mean, price_median,
       price_std, open_price, close_price, {_CHANGE},
       CAST(weekofyear(trade_date) AS INTEGER) AS week_no,
       min(price_min) OVER (PARTITION BY ticker, date_trunc('week', trade_date)) AS week_min,
       max(price_max) OVER (PARTITION BY ticker, date_trunc('week', trade_date)) AS week_max
FROM stats"""

# Replay of one first-write-wins run per landing date.
REPLAYED_RUNS = f"""WITH {VALID_TICKS}, {_PROCESSED},
t AS (SELECT *, CAST(loaded_at AS DATE) AS run_date FROM valid
      WHERE trade_date NOT IN (SELECT trade_date FROM done)),
batch AS (SELECT * FROM t QUALIFY run_date = min(run_date) OVER (PARTITION BY trade_date)),
stats AS (
  SELECT ticker, trade_date, run_date, strftime(trade_date, '%A') AS weekday,
         count(*) AS n_readings, min(price) AS price_min, max(price) AS price_max,
         avg(price) AS price_mean, quantile_cont(price, 0.5) AS price_median,
         stddev_samp(price) AS price_std,
         first(price ORDER BY ts, price NULLS FIRST) AS open_price,
         last(price ORDER BY ts, price NULLS FIRST) AS close_price
  FROM batch GROUP BY ticker, trade_date, run_date),
numbered AS (SELECT *, CAST(row_number() OVER (PARTITION BY ticker, run_date, weekday
                            ORDER BY trade_date) AS INTEGER) AS week_no FROM stats)
SELECT ticker, trade_date, weekday, n_readings, price_min, price_max, price_mean, price_median,
       price_std, open_price, close_price, {_CHANGE}, week_no,
       min(price_min) OVER (PARTITION BY ticker, run_date, week_no) AS week_min,
       max(price_max) OVER (PARTITION BY ticker, run_date, week_no) AS week_max, run_date
FROM numbered"""

FACT_ROW_COUNT = f"""WITH {VALID_TICKS}
SELECT count(*) AS n_rows FROM (SELECT DISTINCT ticker, trade_date FROM valid)"""

DATE_COVERAGE = f"""WITH {VALID_TICKS}
SELECT min(trade_date) AS min_date, max(trade_date) AS max_date FROM valid"""

DAY_LISTING = f"""SELECT * FROM ({DAILY_BARS_CALENDAR}) WHERE trade_date = DATE '2026-03-08'
ORDER BY ticker"""

TOP_MOVERS_PER_DAY = f"""WITH {VALID_TICKS}, {_MOVES},
ranked AS (SELECT trade_date, ticker, change_pct,
                  row_number() OVER (PARTITION BY trade_date ORDER BY change_pct DESC, ticker)
                  AS rank FROM moves_pct WHERE change_pct IS NOT NULL)
SELECT trade_date, CAST(rank AS INTEGER) AS rank, ticker, change_pct FROM ranked WHERE rank <= 5"""

TICKER_PERIOD_SUMMARY = f"""WITH bars AS ({DAILY_BARS_CALENDAR}),
per AS (SELECT ticker, min(trade_date) AS first_date, max(trade_date) AS last_date,
               count(*) AS n_days, first(open_price ORDER BY trade_date) AS first_open,
               last(close_price ORDER BY trade_date) AS last_close,
               min(price_min) AS period_low, max(price_max) AS period_high
        FROM bars GROUP BY ticker)
SELECT ticker, first_date, last_date, n_days, first_open, last_close,
       round((last_close - first_open) * 100 / nullif(first_open, 0), 2) + 0.0 AS period_change_pct,
       period_low, period_high FROM per"""

CLOSE_TO_CLOSE_RETURNS = f"""WITH {VALID_TICKS}, {_MOVES},
p AS (SELECT ticker, trade_date, close_price,
             lag(trade_date) OVER (PARTITION BY ticker ORDER BY trade_date) AS prev_date,
             lag(close_price) OVER (PARTITION BY ticker ORDER BY trade_date) AS prev_close
      FROM moves)
SELECT ticker, trade_date, prev_date, prev_close, close_price,
       round((close_price - prev_close) * 100 / nullif(prev_close, 0), 2) + 0.0 AS return_pct
FROM p WHERE prev_date IS NOT NULL"""

OPENING_GAPS = f"""WITH {VALID_TICKS}, {_MOVES},
p AS (SELECT ticker, trade_date, open_price,
             lag(trade_date) OVER (PARTITION BY ticker ORDER BY trade_date) AS prev_date,
             lag(close_price) OVER (PARTITION BY ticker ORDER BY trade_date) AS prev_close
      FROM moves),
g AS (SELECT *, round((open_price - prev_close) * 100 / nullif(prev_close, 0), 2) + 0.0 AS gap_pct
      FROM p WHERE prev_date IS NOT NULL)
SELECT ticker, trade_date, prev_close, open_price, gap_pct FROM g WHERE abs(gap_pct) >= 2.0"""

WEEKDAY_PROFILE = f"""WITH {VALID_TICKS}, {_MOVES}
SELECT ticker, strftime(trade_date, '%A') AS weekday, count(*) AS n_days,
       count(change_pct) AS n_priced, avg(change_pct) AS avg_change_pct
FROM moves_pct GROUP BY ALL"""

MOVING_AVERAGES = f"""WITH {VALID_TICKS}, {_MOVES}
SELECT ticker, trade_date, close_price,
  CASE WHEN count(*) OVER w5 = 5 THEN avg(close_price) OVER w5 END AS sma_5,
  CASE WHEN count(*) OVER w20 = 20 THEN avg(close_price) OVER w20 END AS sma_20
FROM moves
WINDOW w5 AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
       w20 AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)"""

ROLLING_VOLATILITY_20D = f"""WITH {VALID_TICKS}, {_MOVES},
r AS (SELECT ticker, trade_date,
        CASE WHEN close_price > 0 AND lag(close_price) OVER (PARTITION BY ticker ORDER BY trade_date) > 0
             THEN ln(close_price / lag(close_price) OVER (PARTITION BY ticker ORDER BY trade_date)) END AS r
      FROM moves),
v AS (SELECT ticker, trade_date,
        CASE WHEN count(r) OVER w = 20 THEN stddev_samp(r) OVER w END AS vol_20
      FROM r WINDOW w AS (PARTITION BY ticker ORDER BY trade_date
                          ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
SELECT * FROM v WHERE vol_20 IS NOT NULL"""

PRICE_TREND_FIT = f"""WITH {VALID_TICKS}, {_MOVES},
pts AS (SELECT ticker, CAST(date_diff('day', DATE '2026-01-05', trade_date) AS DOUBLE) AS x,
               close_price AS y FROM moves WHERE close_price IS NOT NULL),
fit AS (SELECT ticker, count(*) AS n_points, count(DISTINCT x) AS nx, regr_slope(y, x) AS slope,
               regr_intercept(y, x) AS intercept, regr_r2(y, x) AS r2,
               min(y) AS ymin, max(y) AS ymax FROM pts GROUP BY ticker)
SELECT ticker, n_points, slope, intercept, CASE WHEN ymin <> ymax THEN r2 END AS r2
FROM fit WHERE nx >= 2"""

WEEKLY_BARS_CALENDAR = f"""WITH {VALID_TICKS}
SELECT ticker, CAST(date_trunc('week', trade_date) AS DATE) AS week_start,
       min(trade_date) AS first_day, max(trade_date) AS last_day,
       first(price ORDER BY ts, price NULLS FIRST) AS open_price,
       last(price ORDER BY ts, price NULLS FIRST) AS close_price,
       min(price) AS low, max(price) AS high, count(*) AS n_readings
FROM valid GROUP BY ALL"""

INTRADAY_HOURLY_BARS = f"""WITH {VALID_TICKS}
SELECT ticker, trade_date, CAST(hour(ts) AS INTEGER) AS hour,
       first(price ORDER BY ts, price NULLS FIRST) AS open_price,
       last(price ORDER BY ts, price NULLS FIRST) AS close_price,
       min(price) AS price_min, max(price) AS price_max, count(*) AS n_readings
FROM valid GROUP BY ALL"""

FIRST_LAST_SEEN = f"""WITH {VALID_TICKS}
SELECT ticker, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_ticks,
       count(DISTINCT trade_date) AS n_days FROM valid GROUP BY ticker"""

STALE_QUOTES = f"""WITH {VALID_TICKS}
SELECT ticker, trade_date, count(*) AS n_prices, min(price) AS price FROM valid
WHERE price IS NOT NULL GROUP BY ticker, trade_date
HAVING count(*) >= 3 AND min(price) = max(price)"""

DUPLICATE_TICKS_REPORT = f"""WITH {VALID_TICKS}
SELECT ticker, ts, count(*) AS n_rows, count(DISTINCT price) AS n_distinct_prices,
       min(price) AS min_price, max(price) AS max_price FROM valid GROUP BY ticker, ts
HAVING count(*) > 1"""

LATE_ARRIVALS_REPORT = f"""WITH {VALID_TICKS}
SELECT trade_date, count(*) AS n_ticks,
       count(*) FILTER (WHERE loaded_at >= CAST(trade_date + INTERVAL 2 DAY AS TIMESTAMP)) AS n_late,
       max(epoch_us(loaded_at) - epoch_us(ts)) / 3.6e9 AS max_delay_hours
FROM valid GROUP BY trade_date"""

ASOF_NOON_PRICES = f"""WITH {VALID_TICKS}
SELECT ticker, trade_date, max(ts) AS ts, arg_max(price, (ts, price)) AS price
FROM valid WHERE price IS NOT NULL AND ts <= CAST(trade_date AS TIMESTAMP) + INTERVAL 12 HOUR
GROUP BY ticker, trade_date"""

_FILE_DAY = r"TRY_CAST(regexp_extract(source_file, '(?:^|/)file-(\d{4}-\d{2}-\d{2})-\d{2}-\d{2}\.csv$', 1) AS DATE)"

FILE_DAY_MISMATCH = f"""WITH {VALID_TICKS}
SELECT source_file, {_FILE_DAY} AS file_day, trade_date, count(*) AS n_rows
FROM valid WHERE trade_date <> {_FILE_DAY} GROUP BY ALL"""

TICK_REJECTS = r"""SELECT source_file, row_index, date, codigo, price, loaded_at,
  CASE WHEN ts IS NULL THEN 'bad_time' ELSE 'null_ticker' END AS reason
FROM (SELECT *, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
                THEN try_strptime(replace(date, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts
      FROM quote_ticks)
WHERE ts IS NULL OR codigo IS NULL"""

TICK_QUALITY_REPORT = rf"""WITH r AS (
  SELECT *, {_FILE_DAY} AS file_day,
         CASE WHEN regexp_full_match(date, '\d{{4}}-\d{{2}}-\d{{2}}[ T]\d{{2}}:\d{{2}}:\d{{2}}')
              THEN try_strptime(replace(date, 'T', ' '), '%Y-%m-%d %H:%M:%S') END IS NULL AS bad_time
  FROM quote_ticks),
d AS (SELECT file_day, count(*) AS n FROM (SELECT DISTINCT * FROM quote_ticks) q,
      LATERAL (SELECT {_FILE_DAY} AS file_day) GROUP BY file_day)
SELECT r.file_day, count(*) AS n_rows, count(*) FILTER (WHERE bad_time) AS n_bad_time,
       count(*) FILTER (WHERE codigo IS NULL) AS n_null_ticker,
       count(*) FILTER (WHERE price IS NULL) AS n_null_price,
       count(*) FILTER (WHERE price = 0) AS n_zero_price,
       count(*) - any_value(d.n) AS n_repeated
FROM r JOIN d ON r.file_day IS NOT DISTINCT FROM d.file_day GROUP BY r.file_day"""

SNAPSHOT_FILE_INVENTORY = rf"""WITH d AS (SELECT source_file, count(*) AS n_distinct_rows
                                     FROM (SELECT DISTINCT * FROM quote_ticks) GROUP BY source_file)
SELECT q.source_file, regexp_extract(q.source_file, '^(.*)/[^/]*$', 1) AS collector,
       {_FILE_DAY.replace('source_file', 'q.source_file')} AS file_day,
       CAST(strptime(regexp_extract(q.source_file, 'file-(\d{{4}}-\d{{2}}-\d{{2}}-\d{{2}}-\d{{2}})\.csv$', 1),
                     '%Y-%m-%d-%H-%M') AS TIMESTAMP) AS sweep_end,
       count(*) AS n_rows, any_value(d.n_distinct_rows) AS n_distinct_rows,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM quote_ticks q JOIN d ON q.source_file = d.source_file GROUP BY q.source_file"""

PROCESSED_DATES = f"WITH {_PROCESSED} SELECT trade_date FROM done"

PENDING_DAYS = f"""WITH {_PROCESSED}
SELECT DISTINCT {_FILE_DAY} AS file_day FROM quote_ticks
WHERE {_FILE_DAY} IS NOT NULL AND {_FILE_DAY} NOT IN (SELECT trade_date FROM done)"""

REFINED_PARTITION_SIZES = r"""SELECT TRY_CAST(regexp_extract(object_key,
         '^refined/daily_bars/data=([^/]*)/.*\.parquet$', 1) AS DATE) AS trade_date,
       count(*) AS n_files, sum(size_bytes) AS total_bytes
FROM refined_objects
WHERE regexp_full_match(object_key, 'refined/daily_bars/data=\d{4}-\d{2}-\d{2}/.*\.parquet')
  AND NOT contains(object_key, '/_temporary/')
  AND TRY_CAST(regexp_extract(object_key, '^refined/daily_bars/data=([^/]*)/', 1) AS DATE) IS NOT NULL
GROUP BY 1"""

COMPACTED_SNAPSHOTS = f"""SELECT {_FILE_DAY} AS file_day, date, codigo, price FROM quote_ticks"""

DEDUPED_TICKS = f"""WITH {VALID_TICKS}
SELECT DISTINCT ON (source_file, row_index) source_file, row_index, ticker, ts, trade_date,
       price, loaded_at FROM valid"""

TAXONOMY = """SELECT source_file, row_no, issuer_code, trading_name,
  last_value(sector IGNORE NULLS) OVER w AS sector,
  last_value(subsector IGNORE NULLS) OVER w AS subsector,
  last_value(segment IGNORE NULLS) OVER w AS segment
FROM sector_rows
WHERE row_no > 2 AND trading_name IS DISTINCT FROM 'NOME DE PREGÃO'
WINDOW w AS (PARTITION BY source_file ORDER BY row_no
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

TAXONOMY_PROFILE = f"""SELECT count(*) AS n_rows, count(DISTINCT issuer_code) AS n_issuers,
  count(DISTINCT sector) AS n_sectors, count(DISTINCT subsector) AS n_subsectors,
  count(DISTINCT segment) AS n_segments FROM ({TAXONOMY})"""

CATEGORY_FREQUENCIES = f"""SELECT level, value, count(*) AS n_rows FROM (
  SELECT 'sector' AS level, sector AS value FROM ({TAXONOMY})
  UNION ALL SELECT 'subsector', subsector FROM ({TAXONOMY})
  UNION ALL SELECT 'segment', segment FROM ({TAXONOMY}))
WHERE value IS NOT NULL GROUP BY level, value"""

TICK_ANOMALY_FLAGS = f"""WITH {VALID_TICKS},
p AS (SELECT * FROM valid WHERE price IS NOT NULL),
m AS (SELECT ticker, trade_date, quantile_cont(price, 0.5) AS day_median FROM p GROUP BY ALL),
pm AS (SELECT p.*, m.day_median FROM p JOIN m USING (ticker, trade_date)),
mad AS (SELECT ticker, trade_date, quantile_cont(abs(price - day_median), 0.5) AS mad
        FROM pm GROUP BY ALL)
SELECT source_file, row_index, ticker, ts, price, day_median,
       (price - day_median) / (1.4826 * mad) AS robust_z
FROM pm JOIN mad USING (ticker, trade_date)
WHERE mad > 0 AND abs((price - day_median) / (1.4826 * mad)) > 5"""

# Quote pages: one row per page id with its cleaned element text.
_QUOTE_PAGES = r"""
pages AS (SELECT DISTINCT ON (page_id) * FROM quote_pages ORDER BY page_id),
visible AS (
  SELECT *, regexp_replace(html, '(?is)<!--.*?(-->|$)|<script\b[^>]*>.*?(</script\s*>|$)', '', 'g') AS vis
  FROM pages),
element AS (
  SELECT *, regexp_matches(vis, '(?is)<div(?:\s[^>]*?)?\sclass\s*=\s*["''](?-i:qv-last qv-main)["''][^>]*>(.*?)</div\s*>') AS found,
         regexp_extract(vis, '(?is)<div(?:\s[^>]*?)?\sclass\s*=\s*["''](?-i:qv-last qv-main)["''][^>]*>(.*?)</div\s*>', 1) AS inner_html
  FROM visible),
cleaned AS (
  SELECT *, regexp_replace(replace(replace(replace(replace(
              regexp_replace(inner_html, '<[^>]*>', '', 'g'),
              '&nbsp;', ' '), '&#160;', ' '), '&amp;', '&'), chr(160), ' '),
            '^\s+|\s+$', '', 'g') AS quote_text
  FROM element),
outcome AS (
  SELECT page_id, ticker, fetched_at, http_status,
         CASE WHEN html IS NULL THEN 'no_body'
              WHEN NOT coalesce(found, false) THEN 'no_element'
              WHEN NOT regexp_full_match(quote_text, 'R\$ *(\d{1,3}(?:\.\d{3})+|\d+),(\d+)') THEN 'not_a_price'
         END AS reason,
         CAST(replace(regexp_extract(quote_text, '^R\$ *(\d{1,3}(?:\.\d{3})+|\d+),(\d+)$', 1), '.', '')
              || '.' || regexp_extract(quote_text, '^R\$ *(\d{1,3}(?:\.\d{3})+|\d+),(\d+)$', 2)
              AS DOUBLE) AS parsed
  FROM cleaned)"""

QUOTE_TICKS_FROM_PAGES = f"""WITH {_QUOTE_PAGES},
floored AS (SELECT *, date_trunc('minute', fetched_at) AS fl,
                   epoch_us(fetched_at) - epoch_us(date_trunc('minute', fetched_at)) AS us
            FROM outcome WHERE reason IS NULL)
SELECT page_id, ticker,
       fl + CASE WHEN us > 30000000 OR (us = 30000000 AND minute(fl) % 2 = 1)
                 THEN INTERVAL 1 MINUTE ELSE INTERVAL 0 MINUTE END AS ts,
       parsed AS price
FROM floored"""

QUOTE_PAGE_FAILURES = f"""WITH {_QUOTE_PAGES}
SELECT page_id, ticker, http_status, reason FROM outcome WHERE reason IS NOT NULL"""

QUOTE_SUCCESS_RATE = f"""WITH {_QUOTE_PAGES}
SELECT ticker, CAST(fetched_at AS DATE) AS fetch_date, count(*) AS n_pages,
       count(*) FILTER (WHERE reason IS NULL) AS n_accepted,
       count(*) FILTER (WHERE reason = 'no_body') AS n_no_body,
       count(*) FILTER (WHERE reason = 'no_element') AS n_no_element,
       count(*) FILTER (WHERE reason = 'not_a_price') AS n_not_a_price
FROM outcome GROUP BY ALL"""

# Days of the compacted tick store: batches are landing dates, and a day more than
# three weeks before the last one is settled and has one folder.
TICK_STORE_DAYS = f"""WITH {VALID_TICKS},
days AS (SELECT trade_date, count(DISTINCT CAST(loaded_at AS DATE)) AS n_batches, count(*) AS n_ticks FROM valid GROUP BY 1),
latest AS (SELECT max(CAST(loaded_at AS DATE)) AS batch FROM valid)
SELECT trade_date, trade_date < batch - 21 AS settled, n_batches,
       CASE WHEN trade_date < batch - 21 THEN 1 ELSE n_batches END AS n_folders, n_ticks
FROM days, latest"""

PRICE_PROFILES = f"""
WITH {VALID_TICKS}
SELECT ticker, trade_date, price, count(*) AS n_readings, min(ts) AS first_ts, max(ts) AS last_ts
FROM valid GROUP BY ALL
"""

COLLECTION_OUTAGES = r"""
WITH sweeps AS (
  SELECT DISTINCT split_part(source_file, '/', 1) AS collector,
    try_strptime(regexp_extract(source_file, '/file-(\d{4}-\d{2}-\d{2}-\d{2}-\d{2})\.csv$', 1), '%Y-%m-%d-%H-%M') AS ended
  FROM quote_ticks),
named AS (SELECT * FROM sweeps WHERE ended IS NOT NULL),
hours AS (
  SELECT h, row_number() OVER (ORDER BY h) AS n
  FROM (SELECT unnest(generate_series(min(ended)::DATE::TIMESTAMP, max(ended)::DATE + INTERVAL 23 HOUR, INTERVAL 1 HOUR)) AS h FROM named)
  WHERE isodow(h) <= 5 AND hour(h) BETWEEN 8 AND 19),
missed AS (
  SELECT collector, h, n - row_number() OVER (PARTITION BY collector ORDER BY n) AS island
  FROM (SELECT DISTINCT collector FROM named) c CROSS JOIN hours
  WHERE NOT EXISTS (SELECT 1 FROM named s WHERE s.collector = c.collector AND date_trunc('hour', s.ended) = h))
SELECT collector, min(h) AS outage_start, max(h) + INTERVAL 1 HOUR AS outage_end, count(*) AS n_missed
FROM missed GROUP BY collector, island
"""

HOURLY_PRICE_PANEL = f"""
WITH {VALID_TICKS},
t AS (SELECT * FROM valid WHERE price IS NOT NULL),
panel AS (SELECT * FROM (SELECT DISTINCT date_trunc('hour', ts) AS hour_start FROM t)
  JOIN (SELECT ticker, date_trunc('hour', min(ts)) AS first FROM t GROUP BY ticker) ON hour_start >= first),
last AS (SELECT ticker, ts, max(price) AS price FROM t GROUP BY ticker, ts)
SELECT p.ticker, hour_start, price, ts AS price_ts, ts < hour_start AS is_carried
FROM (SELECT *, hour_start + INTERVAL '3599.999999 seconds' AS hour_end FROM panel) p
ASOF JOIN last l ON p.ticker = l.ticker AND p.hour_end >= l.ts
"""

# The first reading of a day that stands five percent or more away from its open.
MOVE_ALERTS = f"""WITH {VALID_TICKS}, {_MOVES},
away AS (
  SELECT ticker, trade_date, ts AS alert_ts, open_price, price,
         round((price - open_price) * 100 / nullif(open_price, 0), 2) + 0.0 AS move_pct
  FROM valid JOIN moves USING (ticker, trade_date))
SELECT * FROM away WHERE abs(move_pct) >= 5
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY alert_ts, price DESC) = 1"""

# Closes above every price of the ticker's previous twenty days with data.
BREAKOUT_DAYS = f"""WITH {VALID_TICKS}, days AS (
  SELECT ticker, trade_date, last(price ORDER BY ts, price NULLS FIRST) AS close_price, max(price) AS high
  FROM valid GROUP BY ticker, trade_date)
SELECT ticker, trade_date, close_price, max(high) OVER w AS previous_high FROM days
WINDOW w AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER w = 20 AND close_price > max(high) OVER w"""
