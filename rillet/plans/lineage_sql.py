"""Reference SQL (DuckDB dialect) for the lineage jobs."""

DISTINCT_LINEAGE = """
le AS (SELECT DISTINCT * FROM lineage_events),
edge_rows AS (
  SELECT run_id, job_namespace, job_name, event_time, unnest(inputs) AS source, outputs FROM le
),
edges AS (
  SELECT DISTINCT source, unnest(outputs) AS target FROM edge_rows
)"""

RUNS = DISTINCT_LINEAGE + """,
runs AS (
  SELECT run_id, any_value(job_namespace) AS job_namespace, any_value(job_name) AS job_name,
    min(event_time) FILTER (WHERE event_type = 'START') AS started_at,
    max(event_time) FILTER (WHERE event_type IN ('COMPLETE', 'FAIL', 'ABORT')) AS ended_at,
    COALESCE(arg_max(event_type, event_time) FILTER (WHERE event_type IN ('COMPLETE', 'FAIL', 'ABORT')), 'RUNNING') AS state,
    list_sort(list_distinct(flatten(list(COALESCE(inputs, []::VARCHAR[]))))) AS inputs,
    list_sort(list_distinct(flatten(list(COALESCE(outputs, []::VARCHAR[]))))) AS outputs
  FROM le GROUP BY run_id
),
runs2 AS (
  SELECT run_id, job_namespace, job_name, started_at, ended_at, state,
         (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_s, inputs, outputs
  FROM runs
)"""

LINEAGE_RUNS_SQL = "WITH " + RUNS + """
SELECT * FROM runs2
"""

LINEAGE_EDGES_SQL = "WITH " + DISTINCT_LINEAGE + """,
pairs AS (SELECT run_id, job_namespace, job_name, event_time, source, unnest(outputs) AS target FROM edge_rows)
SELECT source, target, count(DISTINCT (job_namespace, job_name)) AS jobs, count(DISTINCT run_id) AS runs,
       max(event_time) AS last_seen
FROM pairs GROUP BY source, target
"""

LINEAGE_IMPACT_SQL = "WITH RECURSIVE " + DISTINCT_LINEAGE + """,
reach(dataset, depth) AS (
  SELECT 'bronze.payments_raw', 0
  UNION
  SELECT e.target, r.depth + 1 FROM reach r JOIN edges e ON e.source = r.dataset
  WHERE r.depth < (SELECT count(*) FROM edges)
)
SELECT dataset, CAST(min(depth) AS INTEGER) AS depth FROM reach GROUP BY dataset
"""

LINEAGE_CYCLES_SQL = "WITH RECURSIVE " + DISTINCT_LINEAGE + """,
reach(a, b) AS (
  SELECT source, target FROM edges
  UNION
  SELECT r.a, e.target FROM reach r JOIN edges e ON e.source = r.b
),
on_cycle AS (SELECT DISTINCT a AS dataset FROM reach WHERE a = b),
comp AS (
  SELECT c.dataset, least(c.dataset, min(r.b) FILTER (WHERE r2.a IS NOT NULL)) AS component,
         count(DISTINCT r.b) FILTER (WHERE r2.a IS NOT NULL) AS component_size
  FROM on_cycle c JOIN reach r ON r.a = c.dataset LEFT JOIN reach r2 ON r2.a = r.b AND r2.b = c.dataset
  GROUP BY c.dataset
)
SELECT dataset, component, component_size FROM comp
"""

LINEAGE_RUN_STATS_SQL = "WITH " + RUNS + """
SELECT job_namespace, job_name, count(*) AS runs,
  count(*) FILTER (WHERE state = 'COMPLETE') AS completed, count(*) FILTER (WHERE state = 'FAIL') AS failed,
  count(*) FILTER (WHERE state = 'ABORT') AS aborted, count(*) FILTER (WHERE state = 'RUNNING') AS open_runs,
  CASE WHEN count(*) FILTER (WHERE state IN ('COMPLETE', 'FAIL', 'ABORT')) > 0
       THEN count(*) FILTER (WHERE state = 'FAIL') / count(*) FILTER (WHERE state IN ('COMPLETE', 'FAIL', 'ABORT')) END AS failure_rate,
  arg_max(state, (COALESCE(epoch_us(started_at), -9223372036854775807), run_id)) AS last_state,
  avg(duration_s) AS avg_duration_s, max(duration_s) AS max_duration_s
FROM runs2 GROUP BY job_namespace, job_name
"""

LINEAGE_DATASET_ARRAYS_SQL = "WITH " + DISTINCT_LINEAGE + """
SELECT run_id, event_type, list_sort(list_distinct(COALESCE(inputs, []::VARCHAR[]))) AS inputs_sorted,
       CAST(len(list_distinct(COALESCE(inputs, []::VARCHAR[]))) AS INTEGER) AS n_inputs,
       list_filter(outputs, lambda x: starts_with(x, 'gold.')) AS gold_outputs,
       outputs[1] AS first_output,
       CAST(COALESCE(list_sum(list_transform(outputs, lambda x: length(x))), 0) AS BIGINT) AS name_chars
FROM le
"""

DATASET_FRESHNESS_SQL = """
WITH le AS (SELECT DISTINCT * FROM lineage_events),
done AS (SELECT run_id, max(event_time) AS t FROM le WHERE event_type = 'COMPLETE' GROUP BY run_id),
o AS (SELECT DISTINCT run_id, d FROM (SELECT run_id, unnest(outputs) AS d FROM le) WHERE d IS NOT NULL),
i AS (SELECT DISTINCT run_id, s FROM (SELECT run_id, unnest(inputs) AS s FROM le) WHERE s IS NOT NULL),
w AS (SELECT d, max(t) AS last_written FROM o JOIN done USING (run_id) GROUP BY d),
e AS (SELECT DISTINCT d, s FROM o JOIN done USING (run_id) JOIN i USING (run_id) WHERE d <> s)
SELECT w.d AS dataset, any_value(w.last_written) AS last_written, count(e.s) AS sources,
       max(ws.last_written) AS newest_source,
       COALESCE(max(ws.last_written) > any_value(w.last_written), FALSE) AS stale
FROM w LEFT JOIN e ON e.d = w.d LEFT JOIN w ws ON ws.d = e.s GROUP BY w.d
"""
