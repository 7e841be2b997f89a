"""Reference SQL (DuckDB dialect) for the text jobs."""

from rillet.functions.tokens import TOKEN_PATTERN

TOKENS = f"""
lines_tokens AS (
  SELECT file_path, line_no, regexp_extract_all(line, '{TOKEN_PATTERN}') AS toks FROM text_lines
),
tokens AS (
  SELECT file_path, line_no, unnest(toks) AS word, unnest(generate_series(0, len(toks) - 1)) AS pos
  FROM lines_tokens WHERE len(toks) > 0
)"""

WORD_COUNT_SQL = "WITH " + TOKENS + """
SELECT word, count(*) AS count FROM tokens GROUP BY word
"""

CANAL_JSON_REPLAY_SQL = WORD_COUNT_SQL

TOP_WORDS_PER_FILE_SQL = "WITH " + TOKENS + """
SELECT file_path, CAST(place AS INTEGER) AS place, word, count FROM (
  SELECT file_path, word, count(*) AS count,
         row_number() OVER (PARTITION BY file_path ORDER BY count(*) DESC, word) AS place
  FROM tokens GROUP BY file_path, word
) WHERE place <= 3
"""

PYTHON_UDTF_TOKENS_SQL = "WITH " + TOKENS + """
SELECT file_path, line_no, CAST(pos AS INTEGER) AS pos, word FROM tokens
"""

OCCURRENCES = TOKENS + """,
occ AS (
  SELECT word, row_number() OVER (PARTITION BY word ORDER BY file_path, line_no, pos) AS n FROM tokens
)"""

WORD_COUNT_STREAM_SQL = "WITH " + OCCURRENCES + """
SELECT word, n AS count, '(' || word || ',' || CAST(n AS VARCHAR) || ')' AS line FROM occ
"""

WORD_COUNT_CHANGELOG_SQL = "WITH " + OCCURRENCES + """
SELECT word, n AS count, '+I' AS op, n AS seq, 'INSERT' AS type FROM occ WHERE n = 1
UNION ALL SELECT word, n - 1, '-U', n, 'DELETE' FROM occ WHERE n > 1
UNION ALL SELECT word, n, '+U', n, 'INSERT' FROM occ WHERE n > 1
"""

CSV_LINES_ROUND_TRIP_SQL = """
SELECT file_path, line_no, line FROM text_lines
"""

PRINT_WORD_CHANGES_SQL = "WITH " + OCCURRENCES + """
SELECT word, n AS seq, '+I' AS op, '+I[' || word || ', ' || CAST(n AS VARCHAR) || ']' AS line FROM occ WHERE n = 1
UNION ALL SELECT word, n, '-U', '-U[' || word || ', ' || CAST(n - 1 AS VARCHAR) || ']' FROM occ WHERE n > 1
UNION ALL SELECT word, n, '+U', '+U[' || word || ', ' || CAST(n AS VARCHAR) || ']' FROM occ WHERE n > 1
"""
