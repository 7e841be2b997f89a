"""Reference SQL (DuckDB dialect) for the text search index."""

TEXT_SEARCH_INDEX_SQL = r"""
WITH words AS (
  SELECT file_path, line_no, unnest(regexp_extract_all(lower(nfc_normalize(line)), '[\p{L}\p{M}\p{Nd}]+')) AS word
  FROM text_lines
)
SELECT word, file_path, count(*) AS occurrences, list_sort(list(DISTINCT line_no)) AS line_numbers
FROM words GROUP BY word, file_path
"""
