"""Reference SQL (DuckDB dialect) for the lakehouse upkeep jobs."""

TABLE_FILE_STATS_SQL = """
SELECT table_name, partition_value, count(*) AS files,
  count(*) FILTER (WHERE content = 'DATA') AS data_files,
  count(*) FILTER (WHERE content IN ('POSITION_DELETES', 'EQUALITY_DELETES')) AS delete_files,
  CAST(COALESCE(sum(record_count) FILTER (WHERE content = 'DATA'), 0) AS BIGINT) AS records,
  CAST(sum(file_size_bytes) AS BIGINT) AS bytes,
  count(*) FILTER (WHERE content = 'DATA' AND file_size_bytes < 16777216) AS small_files,
  CASE WHEN count(*) FILTER (WHERE content = 'DATA') > 0
       THEN count(*) FILTER (WHERE content = 'DATA' AND file_size_bytes < 16777216) / count(*) FILTER (WHERE content = 'DATA') END AS small_share,
  avg(file_size_bytes) FILTER (WHERE content = 'DATA') AS avg_data_bytes
FROM table_files GROUP BY table_name, partition_value
"""

COMPACTION_CANDIDATES_SQL = """
SELECT table_name, partition_value, count(*) AS small_files, CAST(sum(file_size_bytes) AS BIGINT) AS small_bytes,
       CAST(greatest(ceil(sum(file_size_bytes) / 134217728), 1) AS BIGINT) AS target_files, min(added_at) AS oldest_small
FROM table_files WHERE content = 'DATA' AND file_size_bytes < 16777216
GROUP BY table_name, partition_value HAVING count(*) >= 5
"""

TABLE_GROWTH_BY_DAY_SQL = """
WITH daily AS (
  SELECT split_part(table_name, '.', 1) AS layer, CAST(timezone('UTC', added_at) AS DATE) AS day,
         count(*) AS files_added, CAST(sum(file_size_bytes) AS BIGINT) AS bytes_added
  FROM table_files GROUP BY 1, 2
)
SELECT d.*, CAST(sum(bytes_added) OVER (PARTITION BY layer ORDER BY day ROWS UNBOUNDED PRECEDING) AS BIGINT) AS cumulative_bytes,
       (SELECT CAST(sum(e.bytes_added) AS BIGINT) FROM daily e WHERE e.layer = d.layer AND e.day BETWEEN d.day - 6 AND d.day) AS bytes_7d
FROM daily d
"""

CATALOG_TABLE_SCAN_SQL = """
SELECT file_path, table_name, partition_value, content, record_count, file_size_bytes, snapshot_id, added_at FROM table_files
"""

SQL_TABLE_ROUND_TRIP_SQL = """
SELECT * FROM (VALUES (1, 'alpha'), (2, 'beta')) t(id, name)
UNION ALL SELECT merchant_id, merchant_name FROM merchants
"""

EVOLVE_SCHEMA_READ_SQL = """
SELECT merchant_id, merchant_name, CASE WHEN merchant_id > 200 THEN category END AS category, country_code,
       CASE WHEN merchant_id > 200 THEN onboarded_at END AS onboarded_at
FROM merchants
"""
