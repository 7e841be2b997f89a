"""Reference SQL (DuckDB dialect) for the payment reports.

``VALID_PAYMENTS`` states the validity rules over the raw topic records;
``PAYMENTS`` keeps each transaction id's copy at the lowest position.
Each report constant starts from these common table expressions.
"""

VALID_PAYMENTS = r"""
raw_records AS (
  SELECT topic, "partition" AS part, "offset" AS off, "timestamp" AS record_timestamp,
         key, value, TRY(decode(value)) AS v
  FROM payment_messages
),
json_records AS (
  SELECT * EXCLUDE (v), CASE WHEN json_valid(v) THEN v END AS v FROM raw_records
),
typed_records AS (
  SELECT *, COALESCE(json_type(v) = 'OBJECT', FALSE) AS is_obj
  FROM json_records
),
record_fields AS (
  SELECT topic, part, off, record_timestamp, key, value, is_obj,
    CASE WHEN is_obj AND json_type(v, '$.transaction_id') = 'VARCHAR' THEN json_extract_string(v, '$.transaction_id') END AS transaction_id,
    CASE WHEN is_obj AND json_type(v, '$.user_id') = 'VARCHAR' THEN json_extract_string(v, '$.user_id') END AS user_id,
    CASE WHEN is_obj AND json_type(v, '$.merchant') = 'VARCHAR' THEN json_extract_string(v, '$.merchant') END AS merchant,
    CASE WHEN is_obj AND json_type(v, '$.currency') = 'VARCHAR' THEN json_extract_string(v, '$.currency') END AS currency,
    CASE WHEN is_obj AND json_type(v, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
         THEN TRY_CAST(CAST(json_extract(v, '$.amount') AS VARCHAR) AS DECIMAL(38, 10)) END AS amount_raw,
    CASE WHEN is_obj AND json_type(v, '$.transaction_time') = 'VARCHAR' THEN json_extract_string(v, '$.transaction_time') END AS time_text
  FROM typed_records
),
checked_records AS (
  SELECT *,
    CASE WHEN amount_raw = ROUND(amount_raw, 2) AND abs(amount_raw) < 100000000 THEN CAST(amount_raw AS DECIMAL(10, 2)) END AS amount,
    CASE WHEN regexp_full_match(time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN CAST(try_strptime(time_text, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS transaction_time
  FROM record_fields
),
valid_records AS (
  SELECT topic, part, off, record_timestamp, transaction_id, user_id, merchant, currency, amount, transaction_time
  FROM checked_records
  WHERE length(transaction_id) > 0 AND length(user_id) > 0 AND length(merchant) > 0
    AND amount BETWEEN 1 AND 300
    AND currency IN ('EUR', 'USD', 'GBP', 'JPY')
    AND transaction_time IS NOT NULL
),
valid_positions AS (
  SELECT DISTINCT * FROM valid_records
)"""

PAYMENTS = VALID_PAYMENTS + r""",
p AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY part, off) AS rn FROM valid_positions
  ) WHERE rn = 1
),
m AS (
  SELECT merchant_id, merchant_name, category, country_code,
         lower(regexp_replace(merchant_name, '^[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS name_key
  FROM merchants
),
pm AS (
  SELECT p.*, m.merchant_id, m.merchant_name, m.category, m.country_code
  FROM p LEFT JOIN m
    ON m.name_key = lower(regexp_replace(p.merchant, '^[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))
)"""

WITH_PAYMENTS = "WITH " + PAYMENTS

PARSE_PAYMENT_MESSAGES_SQL = "WITH " + VALID_PAYMENTS + r"""
SELECT part AS "partition", off AS "offset", record_timestamp,
       CAST(key AS VARCHAR) AS key_text, is_obj AS parsed,
       transaction_id, user_id, amount, currency, merchant, transaction_time
FROM checked_records
"""

INGEST_PAYMENTS_SQL = "WITH " + VALID_PAYMENTS + r"""
SELECT part AS "partition", off AS "offset", transaction_id, user_id, amount, currency, merchant,
       transaction_time, record_timestamp
FROM valid_positions
"""

DEDUPE_PAYMENT_RETRIES_SQL = WITH_PAYMENTS + r"""
SELECT transaction_id, user_id, merchant, amount, currency, transaction_time FROM p
"""

PAYMENT_TOTALS_BY_MERCHANT_CURRENCY_SQL = WITH_PAYMENTS + r"""
SELECT merchant_id, currency, count(*) AS payments, CAST(sum(amount) AS DECIMAL(20, 2)) AS total,
       CAST(round(sum(amount) / count(*), 4) AS DECIMAL(14, 4)) AS avg_amount,
       min(amount) AS min_amount, max(amount) AS max_amount,
       arg_min(user_id, (-amount, transaction_id)) AS top_payer,
       count(*) FILTER (WHERE amount > 100) AS big_payments
FROM pm GROUP BY merchant_id, currency HAVING count(*) >= 10
"""

FILTER_PAYMENTS_SQL = WITH_PAYMENTS + r"""
SELECT transaction_id, user_id, amount, currency, merchant FROM p
WHERE amount BETWEEN 50 AND 150 AND currency IN ('EUR', 'GBP') AND contains(merchant, 'Café')
"""

PAYMENTS_ABOVE_USER_MEAN_SQL = WITH_PAYMENTS + r"""
SELECT transaction_id, user_id, currency, amount,
       CAST(round(CAST(s AS DECIMAL(38, 10)) / n, 6) AS DECIMAL(16, 6)) AS user_mean
FROM (SELECT p.*, sum(amount) OVER (PARTITION BY user_id, currency) AS s,
             count(*) OVER (PARTITION BY user_id, currency) AS n FROM p)
WHERE amount * n > s
"""

PAYMENTS_WITH_MERCHANTS_SQL = WITH_PAYMENTS + r"""
SELECT transaction_id, merchant_id, category, country_code, amount, currency FROM pm WHERE merchant_id IS NOT NULL
"""

MERCHANTS_WITHOUT_PAYMENTS_SQL = WITH_PAYMENTS + r"""
SELECT merchant_id, merchant_name, category FROM m
WHERE merchant_id NOT IN (SELECT merchant_id FROM pm WHERE merchant_id IS NOT NULL)
"""

MERCHANT_PAYMENT_COVERAGE_SQL = WITH_PAYMENTS + r""",
seen AS (
  SELECT lower(regexp_replace(merchant, '^[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS name_key,
         count(*) AS payments, count(DISTINCT merchant) AS spellings
  FROM p GROUP BY 1
)
SELECT m.merchant_id, m.merchant_name, COALESCE(m.name_key, seen.name_key) AS name_key,
       COALESCE(seen.payments, 0) AS payments, COALESCE(seen.spellings, 0) AS spellings
FROM m FULL JOIN seen ON m.name_key = seen.name_key
"""

PAYMENT_AMOUNT_BANDS_SQL = WITH_PAYMENTS + r""",
bands(band, low, high) AS (VALUES ('small', 1, 10), ('medium', 10, 50), ('large', 50, 100), ('huge', 100, 1000))
SELECT band, currency, count(*) AS payments, CAST(sum(amount) AS DECIMAL(20, 2)) AS total
FROM p JOIN bands ON amount >= low AND amount < high GROUP BY band, currency
"""

PAYMENT_LAST_APP_EVENT_SQL = WITH_PAYMENTS + r""",
ev AS (SELECT DISTINCT event_id, user_id, event_type, event_ts FROM app_events),
ranked AS (
  SELECT p.transaction_id, p.user_id, p.transaction_time, ev.event_id, ev.event_type, ev.event_ts,
         row_number() OVER (PARTITION BY p.transaction_id ORDER BY ev.event_ts DESC NULLS LAST, ev.event_id DESC NULLS LAST) AS rn
  FROM p LEFT JOIN ev ON ev.user_id = p.user_id AND ev.event_ts <= p.transaction_time
)
SELECT transaction_id, user_id, transaction_time, event_id, event_type, event_ts FROM ranked WHERE rn = 1
"""

DISTINCT_PAYERS_PER_MERCHANT_SQL = WITH_PAYMENTS + r"""
SELECT merchant_id, count(DISTINCT user_id) AS payers, count(DISTINCT currency) AS currencies,
       count(*) AS payments, count(DISTINCT (user_id, CAST(transaction_time AS DATE))) AS payer_days
FROM pm GROUP BY merchant_id
"""

PAYMENT_ROLLUP_CUBE_SQL = WITH_PAYMENTS + r"""
SELECT currency, category, CAST(grouping(currency, category) AS INTEGER) AS grouping_id,
       count(*) AS payments, CAST(sum(amount) AS DECIMAL(20, 2)) AS total
FROM pm GROUP BY CUBE (currency, category)
"""

PAYMENT_AMOUNT_STATISTICS_SQL = WITH_PAYMENTS + r"""
SELECT currency, count(*) AS payments, avg(CAST(amount AS DOUBLE)) AS mean_amount,
       var_samp(CAST(amount AS DOUBLE)) AS var_amount, stddev_samp(CAST(amount AS DOUBLE)) AS stddev_amount,
       quantile_cont(CAST(amount AS DOUBLE), 0.5) AS median_amount,
       quantile_cont(CAST(amount AS DOUBLE), 0.95) AS p95_amount,
       corr(CAST(amount AS DOUBLE), CAST(hour(transaction_time) AS DOUBLE)) AS corr_hour
FROM p GROUP BY currency
"""

MERCHANTS_PER_CATEGORY_LIST_SQL = r"""
SELECT category, list_sort(list(merchant_name)) AS names,
       array_to_string(list_sort(list(merchant_name)), ', ') AS names_text, count(*) AS merchants
FROM merchants GROUP BY category
"""

RANK_PAYMENTS_PER_USER_SQL = WITH_PAYMENTS + r"""
SELECT transaction_id, user_id, amount,
  CAST(row_number() OVER w AS INTEGER) AS row_num,
  CAST(rank() OVER v AS INTEGER) AS rnk,
  CAST(dense_rank() OVER v AS INTEGER) AS dense_rnk,
  COALESCE(CASE WHEN count(*) OVER (PARTITION BY user_id) = 1 THEN 0.0 ELSE percent_rank() OVER v END, 0.0) AS pct_rank,
  cume_dist() OVER (PARTITION BY user_id ORDER BY amount DESC) AS cume,
  CAST(ntile(4) OVER w AS INTEGER) AS quartile
FROM p WINDOW w AS (PARTITION BY user_id ORDER BY amount DESC, transaction_id),
              v AS (PARTITION BY user_id ORDER BY amount DESC)
"""

TIME_BETWEEN_PAYMENTS_SQL = WITH_PAYMENTS + r"""
SELECT transaction_id, user_id,
  lag(transaction_id) OVER w AS prev_transaction_id,
  lag(transaction_time) OVER w AS prev_time,
  CAST(epoch(transaction_time) - epoch(lag(transaction_time) OVER w) AS BIGINT) AS gap_seconds,
  lead(amount) OVER w AS next_amount,
  first_value(amount) OVER w AS first_amount,
  CAST(row_number() OVER w AS INTEGER) AS nth
FROM p WINDOW w AS (PARTITION BY user_id ORDER BY transaction_time, transaction_id)
"""

MOVING_SPEND_24H_SQL = WITH_PAYMENTS + r"""
SELECT a.transaction_id, a.user_id, a.currency, CAST(sum(b.amount) AS DECIMAL(20, 2)) AS spend_24h, count(*) AS count_24h
FROM p a JOIN p b ON a.user_id = b.user_id AND a.currency = b.currency
  AND b.transaction_time BETWEEN a.transaction_time - INTERVAL 24 HOUR AND a.transaction_time
GROUP BY a.transaction_id, a.user_id, a.currency
"""

LARGEST_PAYMENTS_PAGE_SQL = WITH_PAYMENTS + r"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY amount DESC, transaction_id) AS position, transaction_id, user_id, amount
  FROM p WHERE currency = 'EUR'
) WHERE position BETWEEN 101 AND 150
"""

TOP_MERCHANTS_PER_CURRENCY_SQL = WITH_PAYMENTS + r"""
SELECT currency, CAST(place AS INTEGER) AS place, merchant_id, merchant_name, total FROM (
  SELECT currency, merchant_id, merchant_name, CAST(sum(amount) AS DECIMAL(20, 2)) AS total,
         row_number() OVER (PARTITION BY currency ORDER BY sum(amount) DESC, merchant_id) AS place
  FROM pm WHERE merchant_id IS NOT NULL GROUP BY currency, merchant_id, merchant_name
) WHERE place <= 3
"""

USER_CURRENCY_TOTALS_MAP_SQL = WITH_PAYMENTS + r""",
per AS (SELECT user_id, currency, CAST(sum(amount) AS DECIMAL(20, 2)) AS total, count(*) AS n FROM p GROUP BY 1, 2)
SELECT user_id, map_from_entries(list((currency, total))) AS totals, CAST(sum(n) AS BIGINT) AS n_payments,
       max(total) FILTER (WHERE currency = 'EUR') AS eur_total, CAST(count(*) AS INTEGER) AS n_currencies
FROM per GROUP BY user_id
"""

NORMALIZE_MERCHANT_NAMES_SQL = WITH_PAYMENTS + r""",
raw AS (SELECT merchant AS raw, count(*) AS payments FROM p GROUP BY merchant),
t AS (SELECT raw, trim(raw, ' ') AS trimmed, payments FROM raw)
SELECT raw, trimmed, replace(upper(replace(trimmed, 'ß', chr(1))), chr(1), 'ß') AS upper_name, lower(trimmed) AS lower_name,
       CAST(length(trimmed) AS INTEGER) AS n_chars,
       CASE WHEN length(trimmed) >= 40 THEN substring(trimmed, 1, 40) ELSE lpad(trimmed, 40, '.') END AS padded,
       split_part(trimmed, ' ', 1) AS first_word,
       regexp_replace(trimmed, '[^\x00-\x7F]', '?', 'g') AS ascii_only, payments
FROM t
"""

PAYMENT_TIME_PARTS_SQL = WITH_PAYMENTS + r"""
SELECT transaction_id, CAST(transaction_time AS DATE) AS pay_date, CAST(hour(transaction_time) AS INTEGER) AS pay_hour,
       CAST(isodow(transaction_time) AS INTEGER) AS iso_weekday, CAST(week(transaction_time) AS INTEGER) AS iso_week,
       date_trunc('week', transaction_time) AS week_start,
       CAST(date_diff('day', DATE '2026-10-01', CAST(transaction_time AS DATE)) AS INTEGER) AS day_index,
       transaction_time + INTERVAL 30 DAY AS due_time,
       CAST(trunc((epoch_us(timezone('UTC', record_timestamp)) - epoch_us(transaction_time)) / 1000000.0) AS BIGINT) AS delay_seconds
FROM p
"""

AMOUNT_ROUNDING_SQL = WITH_PAYMENTS + r"""
SELECT transaction_id, CAST(amount * 100 AS BIGINT) AS cents, CAST(floor(amount) AS BIGINT) AS floor_units,
       CAST(round(amount, 0) AS BIGINT) AS round_units,
       CAST(round(amount * 0.2, 2) AS DECIMAL(10, 2)) AS tax, log10(CAST(amount AS DOUBLE)) AS log10_amount,
       CAST(amount AS DOUBLE) / CAST(sum(amount) OVER (PARTITION BY user_id, currency) AS DOUBLE) AS share_of_user
FROM p
"""

USERS_IN_EVENTS_OR_PAYMENTS_SQL = WITH_PAYMENTS + r"""
SELECT user_id FROM app_events UNION SELECT user_id FROM p
"""

USERS_IN_EVENTS_AND_PAYMENTS_SQL = WITH_PAYMENTS + r"""
SELECT user_id FROM app_events INTERSECT SELECT user_id FROM p
"""

EVENT_USERS_EXCEPT_PAYERS_BAG_SQL = WITH_PAYMENTS + r""",
a AS (SELECT user_id, count(DISTINCT event_id) AS a FROM app_events GROUP BY user_id),
b AS (SELECT user_id, count(*) AS b FROM p GROUP BY user_id)
SELECT a.user_id, a.a - COALESCE(b.b, 0) AS remaining FROM a LEFT JOIN b USING (user_id)
WHERE a.a - COALESCE(b.b, 0) > 0
"""

USER_SPEND_PROFILE_SQL = WITH_PAYMENTS + r"""
SELECT user_id, count(*) AS payments, list_sort(list(DISTINCT currency)) AS currencies,
       min(transaction_time) AS first_time, max(transaction_time) AS last_time,
       count(DISTINCT CAST(transaction_time AS DATE)) AS active_days,
       CAST(sum(amount) FILTER (WHERE currency = 'EUR') AS DECIMAL(20, 2)) AS eur_total,
       CAST(sum(amount) FILTER (WHERE currency = 'USD') AS DECIMAL(20, 2)) AS usd_total,
       CAST(sum(amount) FILTER (WHERE currency = 'GBP') AS DECIMAL(20, 2)) AS gbp_total,
       CAST(sum(amount) FILTER (WHERE currency = 'JPY') AS DECIMAL(20, 2)) AS jpy_total,
       count(*) FILTER (WHERE epoch_us(timezone('UTC', record_timestamp)) - epoch_us(transaction_time) > 3600000000) / count(*) AS late_share
FROM p GROUP BY user_id
"""

PAYMENT_LATE_ARRIVALS_SQL = WITH_PAYMENTS + r""",
d AS (
  SELECT CAST(transaction_time AS DATE) AS pay_date, amount,
         CAST(trunc((epoch_us(timezone('UTC', record_timestamp)) - epoch_us(transaction_time)) / 1000000.0) AS BIGINT) AS delay
  FROM p
)
SELECT pay_date, count(*) AS payments, count(*) FILTER (WHERE delay > 3600) AS late_payments,
       count(*) FILTER (WHERE delay > 3600) / count(*) AS late_share, max(delay) AS max_delay_s,
       CAST(COALESCE(sum(amount) FILTER (WHERE delay > 3600), 0) AS DECIMAL(20, 2)) AS p_late_total
FROM d GROUP BY pay_date
"""

PAYMENT_DUPLICATE_AUDIT_SQL = "WITH " + VALID_PAYMENTS + r""",
recs AS (
  SELECT c.*, CAST(timezone('UTC', c.record_timestamp) AS DATE) AS day,
         (length(c.transaction_id) > 0 AND length(c.user_id) > 0 AND length(c.merchant) > 0
          AND amount BETWEEN 1 AND 300 AND currency IN ('EUR', 'USD', 'GBP', 'JPY')
          AND transaction_time IS NOT NULL) AS ok
  FROM checked_records c
)
SELECT day, count(*) AS records, count(DISTINCT (part, off)) AS positions,
       count(*) - count(DISTINCT (part, off)) AS redeliveries,
       count(DISTINCT (part, off)) FILTER (WHERE NOT COALESCE(ok, FALSE)) AS invalid,
       count(DISTINCT (part, off)) FILTER (WHERE COALESCE(ok, FALSE)) AS valid,
       count(DISTINCT transaction_id) FILTER (WHERE COALESCE(ok, FALSE)) AS transactions,
       count(DISTINCT (part, off)) FILTER (WHERE COALESCE(ok, FALSE)) - count(DISTINCT transaction_id) FILTER (WHERE COALESCE(ok, FALSE)) AS retries
FROM recs GROUP BY day
"""

TOPIC_PARTITION_STATS_SQL = r"""
WITH pos AS (
  SELECT topic, "partition" AS part, "offset" AS off, any_value(key) AS key, bool_or(value IS NULL) AS tomb,
         count(*) AS copies, min("timestamp") AS min_ts, max("timestamp") AS max_ts
  FROM payment_messages GROUP BY 1, 2, 3
),
hot AS (
  SELECT topic, part, max(n) AS hot FROM (
    SELECT topic, part, key, count(*) AS n FROM pos WHERE key IS NOT NULL GROUP BY 1, 2, 3
  ) GROUP BY 1, 2
)
SELECT pos.topic, pos.part AS "partition", sum(copies) AS records, count(*) AS distinct_offsets,
       min(off) AS min_offset, max(off) AS max_offset, max(off) - min(off) + 1 - count(*) AS missing_offsets,
       sum(copies) - count(*) AS redelivered, count(*) FILTER (WHERE key IS NULL) AS keyless,
       count(*) FILTER (WHERE tomb) AS tombstones, min(min_ts) AS min_timestamp, max(max_ts) AS max_timestamp,
       COALESCE(any_value(hot.hot), 0) / count(*) AS hot_key_share
FROM pos LEFT JOIN hot ON pos.topic = hot.topic AND pos.part = hot.part
GROUP BY pos.topic, pos.part
"""

PYTHON_REDUCE_PER_KEY_SQL = WITH_PAYMENTS + r"""
SELECT user_id, count(*) AS n, max(amount) AS max_amount, min(transaction_time) AS first_time FROM p GROUP BY user_id
"""

STREAM_RUNNING_USER_TOTALS_SQL = WITH_PAYMENTS + r"""
SELECT transaction_id, user_id, currency,
       row_number() OVER w AS running_count, CAST(sum(amount) OVER w AS DECIMAL(20, 2)) AS running_total
FROM p WINDOW w AS (PARTITION BY user_id, currency ORDER BY record_timestamp, part, off
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

STREAM_USER_TOTAL_CHANGELOG_SQL = WITH_PAYMENTS + r""",
r AS (
  SELECT user_id, currency, amount, row_number() OVER w AS n, CAST(sum(amount) OVER w AS DECIMAL(20, 2)) AS total
  FROM p WINDOW w AS (PARTITION BY user_id, currency ORDER BY record_timestamp, part, off
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT user_id, currency, n AS seq, '+I' AS op, n AS payments, total FROM r WHERE n = 1
UNION ALL SELECT user_id, currency, n, '-U', n - 1, CAST(total - amount AS DECIMAL(20, 2)) FROM r WHERE n > 1
UNION ALL SELECT user_id, currency, n, '+U', n, total FROM r WHERE n > 1
"""

TUMBLING_PAYMENT_WINDOWS_SQL = WITH_PAYMENTS + r"""
SELECT date_trunc('hour', transaction_time) AS window_start, date_trunc('hour', transaction_time) + INTERVAL 1 HOUR AS window_end,
       currency, count(*) AS payments, CAST(sum(amount) AS DECIMAL(20, 2)) AS total, count(DISTINCT user_id) AS payers
FROM p GROUP BY 1, 2, 3
"""

STREAM_ENRICH_PAYMENTS_SQL = "WITH " + PAYMENTS.replace("p AS (", "p_unused AS (", 1).replace("FROM p LEFT JOIN m", "FROM valid_positions p LEFT JOIN m", 1) + r"""
SELECT part AS "partition", off AS "offset", transaction_id, merchant_id, category, country_code FROM pm
"""

MERCHANT_DAILY_REVENUE_SQL = WITH_PAYMENTS + r""",
daily AS (
  SELECT CAST(transaction_time AS DATE) AS pay_date, merchant_id, currency, count(*) AS payments,
         CAST(sum(amount) AS DECIMAL(20, 2)) AS revenue, count(DISTINCT user_id) AS payers
  FROM pm GROUP BY 1, 2, 3
)
SELECT d.*, CAST(d.revenue AS DOUBLE) / CAST(sum(d.revenue) OVER (PARTITION BY pay_date, currency) AS DOUBLE) AS day_share,
       (SELECT CAST(sum(e.revenue) AS DECIMAL(20, 2)) FROM daily e
         WHERE e.merchant_id IS NOT DISTINCT FROM d.merchant_id AND e.currency = d.currency
           AND e.pay_date BETWEEN d.pay_date - 6 AND d.pay_date) AS revenue_7d
FROM daily d
"""

OVERWRITE_PAYMENT_PARTITIONS_SQL = WITH_PAYMENTS + r""",
l AS (
  SELECT transaction_id, CAST(transaction_time AS DATE) AS pay_date, amount, currency,
         CASE WHEN timezone('UTC', record_timestamp) < TIMESTAMP '2026-10-20 00:00:00' THEN 1 ELSE 2 END AS load
  FROM p
)
SELECT * FROM l WHERE load = 2 OR pay_date NOT IN (SELECT pay_date FROM l WHERE load = 2)
"""

PAYMENT_FRAUD_ALERTS_SQL = WITH_PAYMENTS + r""",
ordered AS (
  SELECT *, lag(transaction_id) OVER w AS test_transaction_id, lag(amount) OVER w AS test_amount,
         lag(transaction_time) OVER w AS test_time
  FROM p WINDOW w AS (PARTITION BY user_id ORDER BY transaction_time, transaction_id)
)
SELECT transaction_id, user_id, amount, transaction_time, test_transaction_id, test_amount
FROM ordered WHERE amount > 100 AND test_amount < 5 AND transaction_time - test_time <= INTERVAL 1 HOUR
"""

REPAIR_REJECTED_PAYMENTS_SQL = "WITH " + VALID_PAYMENTS + r""",
quoted AS (
  SELECT *, CASE WHEN is_obj AND json_type(decode(value), '$.amount') = 'VARCHAR' THEN json_extract_string(decode(value), '$.amount') END AS digits
  FROM checked_records
),
repaired AS (
  SELECT part, off, record_timestamp, transaction_id, user_id, merchant, upper(currency) AS currency,
    COALESCE(amount, CASE WHEN regexp_full_match(digits, '[0-9]+(\.[0-9]+)?') AND TRY_CAST(digits AS DECIMAL(38, 10)) = TRY_CAST(digits AS DECIMAL(10, 2))
                          THEN TRY_CAST(digits AS DECIMAL(10, 2)) END) AS amount,
    COALESCE(transaction_time, CASE WHEN regexp_full_match(time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                                    THEN CAST(try_strptime(time_text, '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMP) END) AS transaction_time
  FROM quoted
)
SELECT part AS "partition", off AS "offset", transaction_id, user_id, amount, currency, merchant, transaction_time, record_timestamp
FROM repaired
WHERE length(transaction_id) > 0 AND length(user_id) > 0 AND length(merchant) > 0 AND amount BETWEEN 1 AND 300
  AND currency IN ('EUR', 'USD', 'GBP', 'JPY') AND transaction_time IS NOT NULL
  AND transaction_id NOT IN (SELECT transaction_id FROM valid_positions)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY part, off) = 1
"""
