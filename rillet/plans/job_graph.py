"""Reports that follow lineage from run to run and from job to job.

Both searches advance one step at a time over joined edge lists and stop when
a step finds nothing new; each step is checkpointed to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.joins import asof_join
from rillet.plans.lineage import TERMINAL, cut, strongly_connected
from rillet.sources.tables import read_table


def _datasets(events: DataFrame, column: str, *keys: str) -> DataFrame:
    """Distinct ``keys`` and ``dataset`` over the names in array ``column``; null lists and names give none."""
    return events.select(*keys, F.explode(column).alias("dataset")).where("dataset IS NOT NULL").distinct()


def failure_causes(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Failed runs (``run_id``), and the failed runs that wrote their inputs (``run_id``, ``cause``).

    The source of an input is the run that ended last among those with that
    dataset as output, before the failed run started.
    """
    ended = F.when(F.col("event_type").isin(*TERMINAL), F.col("event_time"))
    runs = events.groupBy("run_id").agg(
        F.min(F.when(F.col("event_type") == "START", F.col("event_time"))).alias("started"),
        F.max(ended).alias("ended"), F.max(F.col("event_type") == "FAIL").alias("failed"),
    ).where("started <= ended")
    failed = runs.where("failed").select("run_id", "started")
    # Strictly before the start: the latest instant that counts is a microsecond earlier.
    read = _datasets(events, "inputs", "run_id").join(failed, "run_id").select(
        "run_id", "dataset", (F.col("started") - F.expr("INTERVAL '0.000001' SECOND")).alias("until")
    )
    written = _datasets(events, "outputs", "run_id").join(runs, "run_id").select(
        "dataset", "ended", F.col("run_id").alias("cause"), "failed"
    )
    sources = asof_join(read, written, ["dataset"], "until", "ended", "cause", ["cause", "failed"])
    return failed.select("run_id"), sources.where("failed").select("run_id", "cause").distinct()


def trace_to_roots(nodes: DataFrame, causes: DataFrame) -> DataFrame:
    """Each run's roots, the runs without causes that it leads back to, with the least number of steps.

    A cause has ended before the run it affects starts, so the search ends.
    """
    causes = cut(causes)
    roots = nodes.join(causes, "run_id", "left_anti")
    found = frontier = cut(roots.select("run_id", F.col("run_id").alias("root_run_id"), F.lit(0).cast("long").alias("distance")))
    while not frontier.isEmpty():
        step = frontier.withColumnRenamed("run_id", "cause").join(causes, "cause").select(
            "run_id", "root_run_id", (F.col("distance") + 1).alias("distance")
        )
        frontier = cut(step.distinct().join(found, ["run_id", "root_run_id"], "left_anti"))
        found = cut(found.unionByName(frontier))
    return found


def failed_run_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Each failed run with the earlier failed runs where its trouble began."""
    return trace_to_roots(*failure_causes(read_table(spark, folder, "lineage_events")))


def rebuild_waves(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """The wave of each group of ``groups`` (``node``, ``component``, ``is_job``) along ``edges`` (``source``, ``target``).

    A wave is the greatest number of groups with jobs on a way that ends in
    the group.  Datasets only pass the wave on.
    """
    of = {side: groups.select(F.col("node").alias(side), F.col("component").alias(f"{side}_group")) for side in ("source", "target")}
    needs = cut(
        edges.join(of["source"], "source").join(of["target"], "target")
        .select("source_group", "target_group").distinct().where("source_group != target_group")
    )
    own = cut(groups.groupBy("component").agg(F.max(F.col("is_job").cast("long")).alias("own")))
    waves, changed = own.select("component", "own", F.col("own").alias("wave")), True
    while changed:
        reached = needs.join(waves.select(F.col("component").alias("source_group"), "wave"), "source_group").groupBy(
            F.col("target_group").alias("component")
        ).agg(F.max("wave").alias("before"))
        wave = F.greatest("wave", F.col("own") + F.coalesce("before", F.lit(0)))
        step = cut(waves.join(reached, "component", "left").select("component", "own", wave.alias("wave"), (wave > F.col("wave")).alias("moved")))
        changed = not step.where("moved").isEmpty()
        waves = step.drop("moved")
    return waves.select("component", "wave")


def job_rebuild_order(spark: SparkSession, folder: str) -> DataFrame:
    """All jobs in waves for a full rebuild: each runs after the jobs whose datasets it reads.

    Jobs that need each other form one group and share a wave.  Jobs and
    datasets are nodes of one graph, so a dataset with many writers and many
    readers costs one edge for each, not one for each pair.
    """
    job: Column = F.concat(F.lit("job "), F.to_json(F.array("job_namespace", "job_name")))
    events = read_table(spark, folder, "lineage_events").withColumn("job", job)
    jobs = events.select("job", "job_namespace", "job_name").distinct()
    data = F.concat(F.lit("data "), F.col("dataset"))
    edges = cut(
        _datasets(events, "outputs", "job").select(F.col("job").alias("source"), data.alias("target"))
        .unionByName(_datasets(events, "inputs", "job").select(data.alias("source"), F.col("job").alias("target")))
    )
    groups = strongly_connected(edges).select(F.col("dataset").alias("node"), "component", F.col("dataset").startswith("job ").alias("is_job"))
    sizes = groups.where("is_job").groupBy("component").agg(F.count("*").alias("group_size"))
    placed = groups.where("is_job").join(sizes, "component").join(rebuild_waves(edges, groups), "component")
    # Jobs without any dataset are not in the graph.
    return jobs.join(placed.withColumnRenamed("node", "job"), "job", "left").select(
        "job_namespace", "job_name", F.coalesce("wave", F.lit(1)).alias("wave"), F.coalesce("group_size", F.lit(1)).alias("group_size")
    )
