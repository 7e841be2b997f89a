"""Reference SQL (DuckDB dialect) for the reports that follow lineage from run to run and job to job."""

FAILED_RUN_CAUSES_SQL = """
WITH RECURSIVE runs AS (
  SELECT run_id, min(event_time) FILTER (WHERE event_type = 'START') AS started,
         max(event_time) FILTER (WHERE event_type IN ('COMPLETE', 'FAIL', 'ABORT')) AS ended,
         bool_or(event_type = 'FAIL') AS failed
  FROM lineage_events GROUP BY run_id HAVING started <= ended
),
reads AS (SELECT DISTINCT run_id, unnest(inputs) AS dataset FROM lineage_events),
writes AS (SELECT DISTINCT run_id, unnest(outputs) AS dataset FROM lineage_events),
sources AS (
  SELECT r.run_id, x.dataset, arg_max(s.run_id, (s.ended, s.run_id)) AS source
  FROM runs r JOIN reads x USING (run_id) JOIN writes w ON w.dataset = x.dataset JOIN runs s ON s.run_id = w.run_id
  WHERE r.failed AND s.ended < r.started GROUP BY r.run_id, x.dataset
),
causes AS (SELECT DISTINCT c.run_id, source FROM sources c JOIN runs s ON s.run_id = source WHERE s.failed),
walk(run_id, reached, distance) AS (
  SELECT run_id, run_id, 0 FROM runs WHERE failed
  UNION SELECT w.run_id, c.source, distance + 1 FROM walk w JOIN causes c ON c.run_id = w.reached
)
SELECT run_id, reached AS root_run_id, min(distance) AS distance FROM walk
WHERE reached NOT IN (SELECT run_id FROM causes) GROUP BY ALL
"""

JOB_REBUILD_ORDER_SQL = """
WITH RECURSIVE jobs AS (SELECT DISTINCT job_namespace AS s, job_name AS j FROM lineage_events),
reads AS (SELECT DISTINCT job_namespace AS s, job_name AS j, unnest(inputs) AS dataset FROM lineage_events),
writes AS (SELECT DISTINCT job_namespace AS s, job_name AS j, unnest(outputs) AS dataset FROM lineage_events),
needs AS (
  SELECT DISTINCT (r.s, r.j) AS a, (w.s, w.j) AS b FROM reads r JOIN writes w USING (dataset) WHERE (r.s, r.j) != (w.s, w.j)
),
reach(a, b) AS (SELECT a, b FROM needs UNION SELECT r.a, n.b FROM reach r JOIN needs n ON n.a = r.b),
members AS (
  SELECT (s, j) AS a, (s, j) AS b FROM jobs
  UNION SELECT x.a, x.b FROM reach x JOIN reach y ON x.a = y.b AND x.b = y.a
),
groups AS (SELECT a, min(b) AS g, count(*) AS group_size FROM members GROUP BY a),
above AS (SELECT DISTINCT x.g AS g, y.g AS needed FROM needs JOIN groups x ON x.a = needs.a JOIN groups y ON y.a = needs.b WHERE x.g != y.g),
waves(g, wave) AS (SELECT DISTINCT g, 1 FROM groups UNION SELECT above.g, wave + 1 FROM waves JOIN above ON above.needed = waves.g)
SELECT s, j, max(wave) AS wave, any_value(group_size) AS group_size
FROM jobs JOIN groups ON groups.a = (s, j) JOIN waves USING (g) GROUP BY s, j
"""
