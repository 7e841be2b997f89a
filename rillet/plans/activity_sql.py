"""Reference SQL (DuckDB dialect) for the reports on active users."""

ACTIVE = "active AS (SELECT DISTINCT user_id, CAST(event_ts AS DATE) AS day FROM app_events)"

ROLLING_ACTIVE_USERS_SQL = "WITH " + ACTIVE + """,
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM active)
SELECT d.day, count(DISTINCT user_id) FILTER (WHERE a.day = d.day) AS users_1d,
       count(DISTINCT user_id) FILTER (WHERE a.day > d.day - 7) AS users_7d, count(DISTINCT user_id) AS users_30d
FROM days d LEFT JOIN active a ON a.day <= d.day AND a.day > d.day - 30 GROUP BY d.day
"""

USER_RETENTION_SQL = "WITH " + ACTIVE + """,
firsts AS (SELECT user_id, min(day) AS first_day FROM active GROUP BY user_id),
sizes AS (SELECT first_day, count(*) AS users FROM firsts GROUP BY first_day),
days AS (
  SELECT first_day, users, unnest(generate_series(0, (SELECT max(day) FROM active) - first_day)) AS day_number FROM sizes
),
back AS (
  SELECT first_day, day - first_day AS day_number, count(*) AS n FROM active JOIN firsts USING (user_id) GROUP BY ALL
)
SELECT first_day, day_number, users, COALESCE(n, 0) AS active_users, COALESCE(n, 0) / users AS retention
FROM days LEFT JOIN back USING (first_day, day_number)
"""
