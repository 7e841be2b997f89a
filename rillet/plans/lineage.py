"""Lineage jobs over run events reported by data jobs.

Identical repeated events count once.  Dataset edges come from each event's
inputs paired with its outputs.  Graph searches (downstream impact, cycle
detection) run as frontier joins: each step joins the current frontier with
the edge list and removes what is already known, until nothing new is
found.  Every step's result is checkpointed to the shared checkpoint folder,
which cuts the query plan so it does not grow with the number of steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.session import checkpoint_base
from rillet.sources.tables import read_table

TERMINAL = ("COMPLETE", "FAIL", "ABORT")


def distinct_lineage_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "lineage_events").dropDuplicates(["run_id", "event_type"])


def runs_of(events: DataFrame) -> DataFrame:
    """One row per run: start, end, final state, duration and datasets."""
    terminal = F.col("event_type").isin(*TERMINAL)
    runs = events.groupBy("run_id").agg(
        F.first("job_namespace").alias("job_namespace"),
        F.first("job_name").alias("job_name"),
        F.min(F.when(F.col("event_type") == "START", F.col("event_time"))).alias("started_at"),
        F.max_by(
            F.struct(F.col("event_time").alias("t"), F.col("event_type").alias("s")),
            F.when(terminal, F.col("event_time")),
        ).alias("_end"),
        F.max(terminal.cast("int")).alias("_has_end"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.coalesce("inputs", F.array().cast("array<string>")))))).alias("inputs"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.coalesce("outputs", F.array().cast("array<string>")))))).alias("outputs"),
    )
    ended = F.when(F.col("_has_end") == 1, F.col("_end.t"))
    return runs.select(
        "run_id",
        "job_namespace",
        "job_name",
        "started_at",
        ended.alias("ended_at"),
        F.when(F.col("_has_end") == 1, F.col("_end.s")).otherwise(F.lit("RUNNING")).alias("state"),
        ((F.unix_micros(ended) - F.unix_micros("started_at")) / F.lit(1e6)).cast("double").alias("duration_s"),
        "inputs",
        "outputs",
    )


def lineage_runs(spark: SparkSession, folder: str) -> DataFrame:
    """One record per job run."""
    return runs_of(distinct_lineage_events(spark, folder))


def edge_rows(events: DataFrame) -> DataFrame:
    """One row per (event, input, output) pair."""
    return events.select(
        "run_id",
        "job_namespace",
        "job_name",
        "event_time",
        F.explode("inputs").alias("source"),
        "outputs",
    ).select("run_id", "job_namespace", "job_name", "event_time", "source", F.explode("outputs").alias("target"))


def lineage_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Dataset-to-dataset edges with the jobs and runs behind them."""
    e = edge_rows(distinct_lineage_events(spark, folder))
    return e.groupBy("source", "target").agg(
        F.count_distinct("job_namespace", "job_name").alias("jobs"),
        F.count_distinct("run_id").alias("runs"),
        F.max("event_time").alias("last_seen"),
    )


def edges(spark: SparkSession, folder: str) -> DataFrame:
    return edge_rows(read_table(spark, folder, "lineage_events")).select("source", "target").distinct()


def cut(df: DataFrame) -> DataFrame:
    checkpoint_base(df.sparkSession)
    return df.checkpoint(eager=True)


def reachable(edge_list: DataFrame, roots: DataFrame, downstream: bool = True) -> DataFrame:
    """Datasets reachable from ``roots`` (column ``dataset``) with their least
    depth; the roots have depth 0.  Stops when a step finds nothing new, so
    cycles end the search instead of prolonging it."""
    src, dst = ("source", "target") if downstream else ("target", "source")
    e = cut(edge_list.select(F.col(src).alias("_from"), F.col(dst).alias("_to")).distinct())
    visited = cut(roots.select("dataset").distinct().withColumn("depth", F.lit(0)))
    frontier = visited
    depth = 0
    while True:
        depth += 1
        step = (
            frontier.join(e, frontier.dataset == e._from)
            .select(F.col("_to").alias("dataset"))
            .distinct()
            .join(visited, "dataset", "left_anti")
            .withColumn("depth", F.lit(depth))
        )
        step = cut(step)
        if step.isEmpty():
            return visited.select("dataset", F.col("depth").cast("int"))
        visited = cut(visited.unionByName(step))
        frontier = step


def lineage_impact(spark: SparkSession, folder: str, root: str = "bronze.payments_raw",
                   downstream: bool = True) -> DataFrame:
    """Everything downstream (or upstream) of ``root`` with its least distance."""
    roots = spark.createDataFrame([(root,)], "dataset STRING")
    return reachable(edges(spark, folder), roots, downstream)


def strongly_connected(edge_list: DataFrame) -> DataFrame:
    """Strongly connected components: (dataset, component), where component
    is the least name in the component.

    Colouring method: every node takes the least name that can reach it
    (label propagation along edges).  A node whose colour is its own name
    is the least member of its component, and that component is exactly the
    nodes of the same colour that reach it, found by a backward search
    restricted to that colour.  Found components are removed and the rest
    is coloured again until no node is left.
    """
    e = cut(edge_list.select("source", "target").distinct())
    nodes = cut(
        e.select(F.col("source").alias("node")).union(e.select(F.col("target").alias("node"))).distinct()
    )
    found = None
    while not nodes.isEmpty():
        live = cut(
            e.join(nodes.withColumnRenamed("node", "source"), "source", "left_semi")
            .join(nodes.withColumnRenamed("node", "target"), "target", "left_semi")
        )
        color = cut(nodes.withColumn("color", F.col("node")))
        while True:
            incoming = (
                live.join(color.withColumnRenamed("node", "source"), "source")
                .groupBy(F.col("target").alias("node"))
                .agg(F.min("color").alias("in_color"))
            )
            updated = color.join(incoming, "node", "left").select(
                "node",
                F.least("color", F.coalesce("in_color", "color")).alias("color"),
                (F.coalesce(F.col("in_color") < F.col("color"), F.lit(False))).alias("changed"),
            )
            updated = cut(updated)
            color = updated.select("node", "color")
            if updated.where("changed").isEmpty():
                break
        members = cut(color.where(F.col("node") == F.col("color")).select("node", F.col("color").alias("component")))
        frontier = members
        while True:
            step = (
                frontier.join(live, frontier.node == live.target)
                .select(F.col("source").alias("node"), "component")
                .join(
                    color.select(F.col("node").alias("_n"), F.col("color").alias("_c")),
                    (F.col("node") == F.col("_n")) & (F.col("component") == F.col("_c")),
                    "left_semi",
                )
                .distinct()
                .join(members.select("node"), "node", "left_anti")
            )
            step = cut(step)
            if step.isEmpty():
                break
            members = cut(members.unionByName(step))
            frontier = step
        found = members if found is None else cut(found.unionByName(members))
        nodes = cut(nodes.join(members.select("node"), "node", "left_anti"))
    spark = edge_list.sparkSession
    if found is None:
        return spark.createDataFrame([], "dataset STRING, component STRING")
    return found.select(F.col("node").alias("dataset"), "component")


def lineage_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Datasets on lineage cycles, grouped by strongly connected component."""
    e = edges(spark, folder)
    comp = strongly_connected(e)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    loops = e.where(F.col("source") == F.col("target")).select(F.col("source").alias("dataset")).distinct()
    with_size = comp.join(sizes, "component")
    on_loop = with_size.join(loops, "dataset", "left_semi")
    return (
        with_size.where(F.col("component_size") >= 2)
        .unionByName(on_loop)
        .distinct()
        .select("dataset", "component", F.col("component_size").cast("bigint"))
    )


def lineage_run_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Run counts by outcome, failure rate, last state and durations per job."""
    runs = runs_of(distinct_lineage_events(spark, folder))
    s = F.col("state")
    stats = runs.groupBy("job_namespace", "job_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(s == "COMPLETE").alias("completed"),
        F.count_if(s == "FAIL").alias("failed"),
        F.count_if(s == "ABORT").alias("aborted"),
        F.count_if(s == "RUNNING").alias("open_runs"),
        F.max_by("state", F.struct("started_at", "run_id")).alias("last_state"),
        F.avg("duration_s").alias("avg_duration_s"),
        F.max("duration_s").alias("max_duration_s"),
    )
    ended = F.col("completed") + F.col("failed") + F.col("aborted")
    return stats.select(
        "job_namespace",
        "job_name",
        "runs",
        "completed",
        "failed",
        "aborted",
        "open_runs",
        F.when(ended > 0, F.col("failed") / ended).cast("double").alias("failure_rate"),
        "last_state",
        "avg_duration_s",
        "max_duration_s",
    )


def lineage_dataset_arrays(spark: SparkSession, folder: str) -> DataFrame:
    """Array functions over each distinct lineage event."""
    ev = distinct_lineage_events(spark, folder)
    inputs = F.coalesce("inputs", F.array().cast("array<string>"))
    return ev.select(
        "run_id",
        "event_type",
        F.array_sort(F.array_distinct(inputs)).alias("inputs_sorted"),
        F.size(F.array_distinct(inputs)).cast("int").alias("n_inputs"),
        F.filter("outputs", lambda x: x.startswith("gold.")).alias("gold_outputs"),
        F.try_element_at("outputs", F.lit(1)).alias("first_output"),
        F.aggregate("outputs", F.lit(0).cast("bigint"), lambda acc, x: acc + F.char_length(x)).alias("name_chars"),
    )


def dataset_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """When each dataset was last written by a successful run, and whether its sources were written since."""
    events = distinct_lineage_events(spark, folder)
    done = events.where("event_type = 'COMPLETE'").groupBy("run_id").agg(F.max("event_time").alias("written"))

    def datasets(column: str, name: str) -> DataFrame:
        named = events.select("run_id", F.explode(column).alias(name)).where(F.col(name).isNotNull())
        return named.join(done, "run_id").distinct()

    outputs, inputs = datasets("outputs", "dataset"), datasets("inputs", "source").drop("written")
    last = outputs.groupBy("dataset").agg(F.max("written").alias("last_written"))
    edges = outputs.join(inputs, "run_id").select("dataset", "source").where("dataset != source").distinct()
    newest = edges.join(last.withColumnRenamed("dataset", "source"), "source", "left").groupBy("dataset").agg(
        F.count("*").alias("sources"), F.max("last_written").alias("newest_source")
    )
    return last.join(newest, "dataset", "left").select(
        "dataset", "last_written", F.coalesce("sources", F.lit(0)).alias("sources"), "newest_source",
        F.coalesce(F.col("newest_source") > F.col("last_written"), F.lit(False)).alias("stale"),
    )
