"""Reference SQL (DuckDB dialect) for the ledger over time."""

STATES = """
ch AS (SELECT DISTINCT * FROM account_changes WHERE op <> '-U'),
s1 AS (SELECT DISTINCT * FROM account_snapshots WHERE snapshot_id = 1),
states AS (
  SELECT account_id, seq, '+I' AS op, taken_at AS since, holder, balance, currency FROM s1
  UNION ALL
  SELECT c.account_id, c.seq, c.op, c.committed_at, c.holder, c.balance, c.currency
  FROM ch c LEFT JOIN s1 ON s1.account_id = c.account_id
  WHERE s1.seq IS NULL OR c.seq > s1.seq
)"""

ACCOUNT_HISTORY_SQL = "WITH " + STATES + """,
spans AS (SELECT *, lead(since) OVER (PARTITION BY account_id ORDER BY seq) AS valid_to FROM states)
SELECT account_id, seq, holder, balance, currency, since AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM spans WHERE op <> '-D'
"""

# The whole ledger is rebuilt for every day, as plainly as possible.
DAILY_LEDGER_CLOSE_SQL = "WITH " + STATES + """,
days AS (
  SELECT CAST(unnest(generate_series(
    (SELECT CAST(min(taken_at) AS DATE) FROM s1),
    (SELECT CAST(max(committed_at) AS DATE) FROM account_changes), INTERVAL 1 DAY)) AS DATE) AS day
),
latest AS (
  SELECT day, account_id, arg_max({'op': op, 'balance': balance, 'currency': currency}, seq) AS s
  FROM days JOIN states ON since < day + INTERVAL 1 DAY GROUP BY day, account_id
)
SELECT day, s.currency AS currency, count(*) AS accounts, count(*) - count(s.balance) AS unknown_balances,
       CAST(COALESCE(sum(s.balance), 0) AS DECIMAL(24, 2)) AS total_balance
FROM latest WHERE s.op <> '-D' GROUP BY day, s.currency
"""
