"""Reference SQL (DuckDB dialect) for the ledger jobs."""

CHANGES = """
ch AS (SELECT DISTINCT * FROM account_changes),
s1 AS (SELECT DISTINCT * FROM account_snapshots WHERE snapshot_id = 1),
s2 AS (SELECT DISTINCT * FROM account_snapshots WHERE snapshot_id = 2)"""

MATERIALIZE_ACCOUNTS_FROM_CHANGES_SQL = "WITH " + CHANGES + """,
latest AS (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY seq DESC, CASE WHEN op = '+U' THEN 1 ELSE 0 END DESC) AS rn
  FROM ch WHERE op <> '-U'
)
SELECT account_id, holder, balance, currency, seq FROM latest WHERE rn = 1 AND op IN ('+I', '+U')
"""


def _merge(changes: str) -> str:
    return f"""
newer AS (
  SELECT c.* FROM {changes} c LEFT JOIN s1 ON s1.account_id = c.account_id
  WHERE c.op <> '-U' AND (s1.account_id IS NULL OR c.seq > s1.seq)
),
latest AS (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY seq DESC, CASE WHEN op = '+U' THEN 1 ELSE 0 END DESC) AS rn
  FROM newer
),
merged AS (
  SELECT COALESCE(l.account_id, s1.account_id) AS account_id,
         CASE WHEN l.account_id IS NULL THEN s1.holder ELSE l.holder END AS holder,
         CASE WHEN l.account_id IS NULL THEN s1.balance ELSE l.balance END AS balance,
         CASE WHEN l.account_id IS NULL THEN s1.currency ELSE l.currency END AS currency,
         CASE WHEN l.account_id IS NULL THEN s1.seq ELSE l.seq END AS seq,
         l.op
  FROM s1 FULL JOIN (SELECT * FROM latest WHERE rn = 1) l ON l.account_id = s1.account_id
)"""


MERGE_ACCOUNT_CHANGES_SQL = "WITH " + CHANGES + "," + _merge("ch") + """
SELECT account_id, holder, balance, currency, seq FROM merged WHERE op IS NULL OR op IN ('+I', '+U')
"""

DIFF_ACCOUNT_SNAPSHOTS_SQL = "WITH " + CHANGES + """
SELECT COALESCE(o.account_id, n.account_id) AS account_id,
  CASE WHEN o.account_id IS NULL THEN 'insert' WHEN n.account_id IS NULL THEN 'delete' ELSE 'update' END AS change,
  o.holder AS old_holder, n.holder AS new_holder, o.balance AS old_balance, n.balance AS new_balance,
  o.seq AS old_seq, n.seq AS new_seq
FROM s1 o FULL JOIN s2 n ON o.account_id = n.account_id
WHERE o.account_id IS NULL OR n.account_id IS NULL
   OR o.holder IS DISTINCT FROM n.holder OR o.balance IS DISTINCT FROM n.balance
   OR o.currency IS DISTINCT FROM n.currency OR o.seq IS DISTINCT FROM n.seq
"""

RECONCILE_LEDGER_SQL = "WITH " + CHANGES + """,
before2 AS (SELECT * FROM ch WHERE committed_at < (SELECT min(taken_at) FROM s2)),""" + _merge("before2") + """,
expected AS (SELECT * FROM merged WHERE op IS NULL OR op IN ('+I', '+U'))
SELECT COALESCE(e.account_id, x.account_id) AS account_id,
  CASE WHEN x.account_id IS NULL THEN 'missing' WHEN e.account_id IS NULL THEN 'extra' ELSE 'mismatch' END AS kind,
  e.balance AS expected_balance, x.balance AS exported_balance,
  CAST(x.balance - e.balance AS DECIMAL(15, 2)) AS delta
FROM expected e FULL JOIN s2 x ON e.account_id = x.account_id
WHERE e.account_id IS NULL OR x.account_id IS NULL
   OR e.balance IS DISTINCT FROM x.balance OR e.holder IS DISTINCT FROM x.holder OR e.currency IS DISTINCT FROM x.currency
"""
