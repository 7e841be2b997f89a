"""Reference SQL (DuckDB dialect) for the app event jobs."""

DISTINCT_EVENTS = """
ev AS (SELECT DISTINCT * FROM app_events)"""

PROPS = DISTINCT_EVENTS + """,
pj AS (SELECT *, CASE WHEN json_valid(props) THEN props END AS j FROM ev),
pe AS (
  SELECT *,
    CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
         THEN CAST(json_extract(j, '$.amount') AS DOUBLE) END AS amount,
    CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.screen') = 'VARCHAR'
         THEN json_extract_string(j, '$.screen') END AS screen
  FROM pj
)"""

CLASSIFY_APP_EVENTS_SQL = "WITH " + PROPS + """
SELECT event_id,
  CASE WHEN event_type IN ('pay', 'pay_failed') THEN 'money' WHEN event_type IN ('login', 'logout') THEN 'session'
       WHEN event_type = 'error' THEN 'problem' ELSE 'browse' END AS kind,
  amount, COALESCE(amount, 0.0) AS amount_or_zero,
  CASE WHEN epoch_us(ingested_at) - epoch_us(event_ts) > 3600000000 THEN 'late' ELSE 'ok' END AS lag_class,
  CAST(trunc((epoch_us(ingested_at) - epoch_us(event_ts)) / 1000000.0) AS BIGINT) AS lag_seconds
FROM pe
"""

EXTRACT_EVENT_PROPS_SQL = "WITH " + PROPS + """
SELECT event_type, screen, count(*) AS events, count(amount) AS with_amount, sum(amount) AS amount_total
FROM pe GROUP BY event_type, screen
"""

EVENT_TIME_TEXT_ROUND_TRIP_SQL = """
SELECT event_id, strftime(timezone('UTC', event_ts), '%Y-%m-%d %H:%M:%S') AS ts_text,
       strptime(strftime(timezone('UTC', event_ts), '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') AS ts_back
FROM app_events
"""

APP_SESSIONS_SQL = "WITH " + DISTINCT_EVENTS + """,
marked AS (
  SELECT *, CASE WHEN lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts, event_id) IS NULL
                   OR epoch_us(event_ts) - epoch_us(lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts, event_id)) > 1800000000
                 THEN 1 ELSE 0 END AS starts
  FROM ev
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY event_ts, event_id ROWS UNBOUNDED PRECEDING) AS s FROM marked
)
SELECT user_id, min(event_ts) AS session_start, max(event_ts) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS events, count(*) FILTER (WHERE event_type = 'pay') AS pays, list_sort(list(DISTINCT event_type)) AS types
FROM numbered GROUP BY user_id, s
"""

CHECKOUT_THEN_PAY_WITHIN_10MIN_SQL = "WITH " + DISTINCT_EVENTS + """
SELECT c.event_id AS checkout_id, p.event_id AS pay_id, c.user_id,
       CAST(trunc((epoch_us(p.event_ts) - epoch_us(c.event_ts)) / 1000000.0) AS BIGINT) AS seconds_between
FROM ev c JOIN ev p ON c.user_id = p.user_id AND c.event_type = 'checkout' AND p.event_type = 'pay'
  AND p.event_ts > c.event_ts AND p.event_ts <= c.event_ts + INTERVAL 10 MINUTE
"""

PAYMENT_FUNNEL_BY_DAY_SQL = "WITH " + DISTINCT_EVENTS + """,
conv AS (
  SELECT DISTINCT CAST(timezone('UTC', p.event_ts) AS DATE) AS day, p.user_id
  FROM ev c JOIN ev p ON c.user_id = p.user_id AND c.event_type = 'checkout' AND p.event_type = 'pay'
    AND p.event_ts > c.event_ts AND p.event_ts <= c.event_ts + INTERVAL 10 MINUTE
),
daily AS (
  SELECT CAST(timezone('UTC', event_ts) AS DATE) AS day, count(DISTINCT user_id) AS active_users,
         count(DISTINCT user_id) FILTER (WHERE event_type = 'checkout') AS checkout_users,
         count(DISTINCT user_id) FILTER (WHERE event_type = 'pay') AS pay_users
  FROM ev GROUP BY 1
)
SELECT d.day, active_users, checkout_users, pay_users,
       (SELECT count(*) FROM conv WHERE conv.day = d.day) AS converted_users,
       CASE WHEN checkout_users > 0 THEN (SELECT count(*) FROM conv WHERE conv.day = d.day) / checkout_users END AS conversion
FROM daily d
"""

DEDUPE_REDELIVERED_EVENTS_SQL = """
SELECT DISTINCT event_id, user_id, event_type, event_ts, ingested_at, props FROM app_events
"""

LOAD_APP_EVENTS_TABLE_SQL = """
SELECT DISTINCT event_id, user_id, event_type, event_ts, ingested_at, props,
       CAST(timezone('UTC', event_ts) AS DATE) AS event_date
FROM app_events
"""

COMPACT_SMALL_FILES_SQL = """
SELECT event_id, user_id, event_type, event_ts, ingested_at, props FROM app_events
"""

SLIDING_EVENT_WINDOWS_SQL = "WITH " + DISTINCT_EVENTS + """,
w AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, timezone('UTC', event_ts)) - k * INTERVAL 15 MINUTE AS window_start, event_type
  FROM ev, range(0, 4) t(k)
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, event_type, count(*) AS events
FROM w GROUP BY 1, 2, 3
"""

ARRIVAL_MAX = """
g AS (SELECT ingested_at, max(event_ts) AS m FROM app_events GROUP BY ingested_at),
c AS (SELECT ingested_at, max(m) OVER (ORDER BY ingested_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM g),
t AS (SELECT a.*, c.prev FROM app_events a JOIN c USING (ingested_at))"""

LATE_EVENT_SPLIT_SQL = "WITH " + ARRIVAL_MAX + """
SELECT event_id, event_ts, ingested_at,
       COALESCE(epoch_us(prev) - epoch_us(event_ts) > 3600000000, FALSE) AS late,
       greatest(COALESCE(CAST(trunc((epoch_us(prev) - epoch_us(event_ts)) / 1000000.0) AS BIGINT), 0), 0) AS behind_seconds
FROM t
"""

EVENT_WINDOWS_WATERMARK_SQL = "WITH " + ARRIVAL_MAX + """
SELECT date_trunc('day', timezone('UTC', event_ts)) AS window_start,
       date_trunc('day', timezone('UTC', event_ts)) + INTERVAL 1 DAY AS window_end, event_type, count(*) AS events
FROM t WHERE prev IS NULL OR event_ts >= prev GROUP BY 1, 2, 3
"""

STATE_MACHINE_VIOLATIONS_SQL = "WITH RECURSIVE " + DISTINCT_EVENTS + """,
seq AS (SELECT user_id, event_id, event_type, row_number() OVER (PARTITION BY user_id ORDER BY event_ts, event_id) AS rn FROM ev),
walk AS (
  SELECT s.user_id, s.rn, s.event_id, s.event_type, 'idle' AS before, COALESCE(t.next_state, 'idle') AS after, t.next_state IS NULL AS broken
  FROM seq s LEFT JOIN state_transitions t ON t.state = 'idle' AND t.symbol = s.event_type WHERE s.rn = 1
  UNION ALL
  SELECT s.user_id, s.rn, s.event_id, s.event_type, w.after, COALESCE(t.next_state, 'idle'), t.next_state IS NULL
  FROM walk w JOIN seq s ON s.user_id = w.user_id AND s.rn = w.rn + 1
  LEFT JOIN state_transitions t ON t.state = w.after AND t.symbol = s.event_type
)
SELECT user_id, event_id, before AS state, event_type AS symbol FROM walk WHERE broken
"""

STREAM_APP_SESSIONS_SQL = APP_SESSIONS_SQL
