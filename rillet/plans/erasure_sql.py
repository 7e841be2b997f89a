"""Reference SQL (DuckDB dialect) for erasing users from stored tables."""

ERASE_USER_DATA_SQL = """
WITH rows AS (
  SELECT 'payment_messages' AS table_name, concat(CAST(key AS VARCHAR), ' ', CAST(value AS VARCHAR)) AS texts FROM payment_messages
  UNION ALL SELECT 'app_events', concat(user_id, ' ', props) FROM app_events
),
marked AS (SELECT table_name, regexp_matches(texts, '(USER_00000007|USER_00000012)([^0-9]|$)') AS trace FROM rows)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (WHERE trace) AS rows_erased, count(*) FILTER (WHERE NOT trace) AS rows_left
FROM marked GROUP BY table_name
"""
