"""Streaming jobs over app events, read in arrival order.

Spark's watermark judges a whole micro-batch by the event times of earlier
batches.  The event-window and late-data jobs here need the exact rule "a
row is late when its event time is behind the greatest event time of all
rows that arrived strictly before it", whatever the batch boundaries.  They
run per micro-batch (:func:`behind_max`) with the greatest event time so
far kept as state, and window counts kept until the watermark closes them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.plans.events import distinct_events
from rillet.session import scratch_path
from rillet.sources.tables import read_table_stream
from rillet.streaming.runner import (
    BatchPartitionedTable,
    BatchStateTable,
    foreach_batch,
    run_until_done,
)

# Time buckets used to split a batch when finding each row's running
# maximum in arrival order, and how many of them are carried together.
ARRIVAL_BUCKET_SECONDS = 1
BUCKETS_PER_SPAN = 3600
REPEAT_DELAY = "2 days"


def behind_max(df: DataFrame, arrival: str, event_time: str, prior_max: Column,
               bucket_seconds: int = ARRIVAL_BUCKET_SECONDS) -> DataFrame:
    """Adds ``_prev_max``: the greatest ``event_time`` over all rows with a
    strictly smaller ``arrival`` (and ``prior_max`` from earlier batches).

    Arrival times are cut into buckets, and buckets are joined to spans.
    Maxima are carried forward over the spans, then over the buckets of each
    span; a range window inside the bucket adds rows that arrived earlier in
    it.  No task holds more than a bucket's rows or a span's buckets.
    """
    micros = F.unix_micros(arrival)
    b = df.select("*", F.floor(micros / F.lit(bucket_seconds * 1_000_000)).alias("_ab"))
    per_bucket = b.groupBy("_ab").agg(F.max(event_time).alias("_bmax")).withColumn(
        "_span", F.floor(F.col("_ab") / F.lit(BUCKETS_PER_SPAN))
    )
    spans = Window.orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    in_span = Window.partitionBy("_span").orderBy("_ab").rowsBetween(Window.unboundedPreceding, -1)
    per_span = per_bucket.groupBy("_span").agg(F.max("_bmax").alias("_smax")).select(
        "_span", F.max("_smax").over(spans).alias("_earlier")
    )
    before = per_bucket.join(per_span, "_span").select(
        "_ab", F.greatest("_earlier", F.max("_bmax").over(in_span)).alias("_carry")
    )
    inside = Window.partitionBy("_ab").orderBy(F.unix_micros(arrival)).rangeBetween(Window.unboundedPreceding, -1)
    joined = b.join(before, "_ab").select("*", F.max(event_time).over(inside).alias("_in"))
    return joined.select(
        *df.columns,
        F.greatest(F.col("_carry"), F.col("_in"), prior_max).alias("_prev_max"),
    )


class RunningMax:
    """Greatest event time seen so far, one row per micro-batch version."""

    def __init__(self, spark: SparkSession, path: str):
        self.state = BatchStateTable(spark, path, "max_ts TIMESTAMP")

    def before(self, batch_id: int) -> DataFrame:
        return self.state.before(batch_id)

    def value_before(self, batch_id: int):
        """The greatest event time of batches below ``batch_id`` (a scalar)."""
        return self.state.before(batch_id).agg(F.max("max_ts")).first()[0]

    def write(self, batch_id: int, prior: DataFrame, batch: DataFrame, event_time: str) -> None:
        self.state.write(
            batch_id,
            prior.unionByName(batch.select(F.col(event_time).alias("max_ts"))).agg(F.max("max_ts").alias("max_ts")),
        )


def _time_literal(value) -> Column:
    return F.lit(value).cast("timestamp") if value is not None else F.lit(None).cast("timestamp")


def split_late(spark: SparkSession, folder: str, delay_seconds: int,
               max_files_per_trigger: int | None = None, base: str | None = None) -> tuple[str, str]:
    """Stream app events, routing late rows and on-time rows to two sinks.

    Returns the (on-time, late) folders.  Every row is kept with its
    ``behind_seconds``; the running maximum survives restarts as state.
    """
    base = base or scratch_path(spark, "late_split")
    running = RunningMax(spark, f"{base}/max")

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        prior = running.before(batch_id)
        prior_max = _time_literal(running.value_before(batch_id))
        tagged = behind_max(batch, "ingested_at", "event_ts", prior_max)
        micro_behind = F.unix_micros("_prev_max") - F.unix_micros("event_ts")
        out = tagged.select(
            *batch.columns,
            F.coalesce(micro_behind > delay_seconds * 1_000_000, F.lit(False)).alias("late"),
            F.greatest(F.coalesce((micro_behind / F.lit(1_000_000)).cast("long"), F.lit(0)), F.lit(0)).alias(
                "behind_seconds"
            ),
        ).persist()
        out.where(~F.col("late")).write.mode("overwrite").parquet(f"{base}/on_time/batch={batch_id}")
        out.where(F.col("late")).write.mode("overwrite").parquet(f"{base}/late/batch={batch_id}")
        running.write(batch_id, prior, batch, "event_ts")
        out.unpersist()
        batch.unpersist()

    events = read_table_stream(spark, folder, "app_events", max_files_per_trigger)
    foreach_batch(events, batch_fn, f"{base}/checkpoint")
    return f"{base}/on_time", f"{base}/late"


def _read_parts(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows of all batch folders under ``path``, without the batch column."""
    names = [field.split()[0] for field in schema.split(",")]
    try:
        return spark.read.schema(schema).parquet(path).select(*names)
    except AnalysisException:
        return spark.createDataFrame([], schema)


EVENT_SCHEMA = (
    "event_id BIGINT, user_id STRING, event_type STRING, event_ts TIMESTAMP, "
    "ingested_at TIMESTAMP, props STRING, late BOOLEAN, behind_seconds BIGINT"
)


def late_event_split(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                     base: str | None = None) -> DataFrame:
    """Every app event with its late flag (delay one hour)."""
    on_time, late = split_late(spark, folder, 3600, max_files_per_trigger, base)
    rows = _read_parts(spark, on_time, EVENT_SCHEMA).unionByName(_read_parts(spark, late, EVENT_SCHEMA))
    return rows.select("event_id", "event_ts", "ingested_at", "late", "behind_seconds")


def event_windows_watermark(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                            base: str | None = None) -> DataFrame:
    """Daily event counts per type with a zero-delay watermark; late rows
    (behind the greatest earlier event time) are dropped.

    Each micro-batch adds its on-time rows to the open day windows; the
    windows are state until the watermark passes their end, then final.
    """
    base = base or scratch_path(spark, "event_windows")
    running = RunningMax(spark, f"{base}/max")
    counts = BatchStateTable(spark, f"{base}/open", "window_start TIMESTAMP, event_type STRING, events BIGINT")

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        prior = running.before(batch_id)
        prior_max = _time_literal(running.value_before(batch_id))
        tagged = behind_max(batch, "ingested_at", "event_ts", prior_max)
        on_time = tagged.where(F.col("_prev_max").isNull() | (F.col("event_ts") >= F.col("_prev_max")))
        added = on_time.groupBy(F.date_trunc("day", "event_ts").alias("window_start"), "event_type").agg(
            F.count(F.lit(1)).alias("n")
        )
        merged = counts.before(batch_id).join(added, ["window_start", "event_type"], "full").select(
            "window_start", "event_type",
            (F.coalesce("events", F.lit(0)) + F.coalesce("n", F.lit(0))).alias("events"),
        )
        running.write(batch_id, prior, batch, "event_ts")
        watermark = _time_literal(running.value_before(batch_id + 1))
        closes = F.coalesce((F.col("window_start") + F.expr("INTERVAL 1 DAY")) <= watermark, F.lit(False))
        m = merged.persist()
        m.where(closes).write.mode("overwrite").parquet(f"{base}/final/batch={batch_id}")
        counts.write(batch_id, m.where(~closes))
        m.unpersist()
        batch.unpersist()

    events = read_table_stream(spark, folder, "app_events", max_files_per_trigger)
    foreach_batch(events, batch_fn, f"{base}/checkpoint")
    schema = "window_start TIMESTAMP, event_type STRING, events BIGINT"
    final = _read_parts(spark, f"{base}/final", schema)
    still_open = counts.latest()
    return final.unionByName(still_open).select(
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 DAY")).alias("window_end"),
        "event_type",
        "events",
    )


def sliding_event_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct events per type over one-hour windows sliding every 15 minutes.

    Windows close in append mode once the watermark (two days behind the
    greatest event time) passes them; windows still open when the input
    ends are completed from the same distinct events in one batch step.
    """
    base = scratch_path(spark, "sliding_windows")
    stream = (
        read_table_stream(spark, folder, "app_events")
        .withWatermark("event_ts", REPEAT_DELAY)
        .dropDuplicatesWithinWatermark(["event_id"])
    )
    w = F.window("event_ts", "1 hour", "15 minutes").alias("w")
    agg = stream.groupBy(w, "event_type").agg(F.count(F.lit(1)).alias("events"))
    query = run_until_done(
        agg.writeStream.outputMode("append").format("parquet").option("path", f"{base}/closed"),
        f"{base}/checkpoint",
    )
    closed = spark.read.parquet(f"{base}/closed")
    progress = query.lastProgress or {}
    wm = (progress.get("eventTime") or {}).get("watermark") or "1970-01-01T00:00:00.000Z"
    wm_ts = F.lit(wm).cast("timestamp")
    open_rows = (
        distinct_events(spark, folder)
        .where(F.col("event_ts") >= wm_ts - F.expr("INTERVAL 1 HOUR"))
        .groupBy(F.window("event_ts", "1 hour", "15 minutes").alias("w"), "event_type")
        .agg(F.count(F.lit(1)).alias("events"))
        .where(F.col("w.end") > wm_ts)
    )
    done = closed.unionByName(open_rows.join(closed.select("w", "event_type"), ["w", "event_type"], "left_anti"))
    return done.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "event_type", "events"
    )


def dedupe_redelivered_events(spark: SparkSession, folder: str) -> DataFrame:
    """One delivery of each event id, however far apart the others arrive."""
    return load_app_events_table(spark, folder).drop("event_date")


def pays_after_checkouts(checkouts: DataFrame, pays: DataFrame) -> DataFrame:
    """Pairs of a checkout (``checkout_id, c_user, c_ts``) and a pay
    (``pay_id, p_user, p_ts``) of the same user up to ten minutes later.

    They are joined by user and ten-minute slot, so a busy user's events are
    compared with those of two slots only: a checkout counts in its own slot
    and in the next, a pay in its own.
    """
    def slot(time: str) -> Column:
        return F.floor(F.unix_micros(time) / F.lit(600_000_000))

    c = checkouts.select("*", F.explode(F.array(slot("c_ts"), slot("c_ts") + 1)).alias("c_slot"))
    return c.join(
        pays.withColumn("p_slot", slot("p_ts")),
        F.expr("c_user = p_user AND c_slot = p_slot AND p_ts > c_ts AND p_ts <= c_ts + INTERVAL 10 MINUTES"),
    )


def checkout_then_pay_within_10min(spark: SparkSession, folder: str) -> DataFrame:
    """Stream-stream interval join of checkouts and pays of the same user.

    Both sides carry a watermark, so join state is dropped once no later
    row can match it.
    """
    base = scratch_path(spark, "checkout_pay")

    def side(kind: str, id_name: str, ts_name: str, user_name: str) -> DataFrame:
        return (
            read_table_stream(spark, folder, "app_events")
            .where(F.col("event_type") == kind)
            .withWatermark("event_ts", REPEAT_DELAY)
            .dropDuplicatesWithinWatermark(["event_id"])
            .select(F.col("event_id").alias(id_name), F.col("user_id").alias(user_name), F.col("event_ts").alias(ts_name))
        )

    joined = pays_after_checkouts(
        side("checkout", "checkout_id", "c_ts", "c_user"), side("pay", "pay_id", "p_ts", "p_user")
    ).select(
        "checkout_id",
        "pay_id",
        F.col("c_user").alias("user_id"),
        ((F.unix_micros("p_ts") - F.unix_micros("c_ts")) / F.lit(1_000_000)).cast("long").alias("seconds_between"),
    )
    run_until_done(joined.writeStream.format("parquet").option("path", f"{base}/out"), f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/out")


APP_EVENT_COLUMNS = (
    "event_id BIGINT, user_id STRING, event_type STRING, event_ts TIMESTAMP, "
    "ingested_at TIMESTAMP, props STRING, event_date DATE"
)


def new_events(batch: DataFrame, batch_id: int, writer: str, table: BatchPartitionedTable) -> DataFrame:
    """The batch's events, each once, without those that other batches have stored.

    Deliveries of an event are identical, so only the stored days that the
    batch itself holds are looked at; no event is too late to be loaded.
    """
    batch = batch.dropDuplicates(["event_id"])
    days = F.broadcast(batch.select("event_date").distinct())
    others = (F.col("batch_id") != batch_id) | (F.col("writer") != writer)
    stored = batch.sparkSession.table(table.name).where(others).join(days, "event_date").select("event_date", "event_id")
    return batch.join(stored, ["event_date", "event_id"], "left_anti")


def load_events(spark: SparkSession, folder: str, table: BatchPartitionedTable, checkpoint: str,
                writer: str = "load_app_events", max_files_per_trigger: int | None = None) -> None:
    """Continuously load distinct app events into ``table``."""
    stream = read_table_stream(spark, folder, "app_events", max_files_per_trigger)
    stream = stream.withColumn("event_date", F.to_date("event_ts"))
    foreach_batch(stream, lambda b, i: table.write(new_events(b, i, writer, table), writer, i), checkpoint)


def app_events_table(spark: SparkSession, base: str, name: str | None = None) -> BatchPartitionedTable:
    """The date-partitioned app event table under ``base`` (created if absent)."""
    name = name or f"events_{uuid.uuid4().hex[:10]}.app_events"
    namespace = name.split(".")[0]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{base}/{namespace}.db'")
    return BatchPartitionedTable(spark, name, f"{base}/app_events", APP_EVENT_COLUMNS, ["event_date"])


def load_app_events_table(spark: SparkSession, folder: str) -> DataFrame:
    """The loaded app event table after the stream finishes."""
    base = scratch_path(spark, "load_app_events")
    table = app_events_table(spark, base)
    load_events(spark, folder, table, f"{base}/checkpoint")
    return table.read().select(
        "event_id", "user_id", "event_type", "event_ts", "ingested_at", "props", F.col("event_date").cast("date")
    )



ACTIVITY_COLUMNS = "source STRING, user_id STRING, event_time TIMESTAMP, kind STRING, ref STRING"


def concurrent_stream_writers(spark: SparkSession, folder: str) -> DataFrame:
    """Two streaming jobs appending to one shared activity table at once.

    App events and valid payments are loaded by two concurrently running
    queries, each with its own checkpoint and writer name.  Each batch
    replaces only its own ``(writer, batch_id)`` partitions, so the
    writers never touch each other's files and either can restart alone;
    readers see whole batches of both.
    """
    from rillet.streaming.payments import valid_stream

    base = scratch_path(spark, "shared_activity")
    namespace = f"shared_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{base}/{namespace}.db'")
    table = BatchPartitionedTable(spark, f"{namespace}.activity", f"{base}/activity", ACTIVITY_COLUMNS)
    events = (
        read_table_stream(spark, folder, "app_events")
        .withWatermark("event_ts", REPEAT_DELAY)
        .dropDuplicatesWithinWatermark(["event_id"])
        .select(F.lit("app").alias("source"), "user_id", F.col("event_ts").alias("event_time"),
                F.col("event_type").alias("kind"), F.col("event_id").cast("string").alias("ref"))
    )
    pays = (
        valid_stream(spark, folder)
        .select(F.lit("payments").alias("source"), "user_id", F.col("transaction_time").alias("event_time"),
                F.col("currency").alias("kind"), F.col("transaction_id").alias("ref"))
    )
    queries = [
        events.writeStream.foreachBatch(lambda b, i: table.write(b, "app_events_loader", i))
        .option("checkpointLocation", f"{base}/checkpoints/app").trigger(availableNow=True).start(),
        pays.writeStream.foreachBatch(lambda b, i: table.write(b, "payments_loader", i))
        .option("checkpointLocation", f"{base}/checkpoints/payments").trigger(availableNow=True).start(),
    ]
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))
    return table.read().select("source", "user_id", "event_time", "kind", "ref")


def stream_app_sessions(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Sessions of app activity computed as a stream with session windows.

    Events of a user join one session while each follows the previous one
    by at most 30 minutes.  Spark's session window merges events whose gap
    is below its duration, so the duration is 30 minutes and one
    microsecond (the time resolution): a gap of exactly 30 minutes stays in
    the session.  Sessions are emitted once the watermark (two days behind
    the greatest event time) passes their end; sessions still open when the
    input ends are finished in one batch step over the users active near
    the end.
    """
    from rillet.plans.events import SESSION_GAP_SECONDS, app_sessions_of

    base = scratch_path(spark, "stream_sessions")
    gap = f"{SESSION_GAP_SECONDS * 1_000_000 + 1} microseconds"
    stream = (
        read_table_stream(spark, folder, "app_events", max_files_per_trigger)
        .withWatermark("event_ts", REPEAT_DELAY)
        .dropDuplicatesWithinWatermark(["event_id"])
    )
    sessions = stream.groupBy("user_id", F.session_window("event_ts", gap).alias("s")).agg(
        F.max("event_ts").alias("last"),
        F.count(F.lit(1)).alias("events"),
        F.sum(F.when(F.col("event_type") == "pay", 1).otherwise(0)).cast("bigint").alias("pays"),
        F.collect_set("event_type").alias("types"),
    )
    query = run_until_done(
        sessions.writeStream.outputMode("append").format("parquet").option("path", f"{base}/closed"),
        f"{base}/checkpoint",
    )
    closed = spark.read.parquet(f"{base}/closed").select(
        "user_id",
        F.col("s.start").alias("session_start"),
        (F.col("last") + F.expr(f"INTERVAL {SESSION_GAP_SECONDS} SECONDS")).alias("session_end"),
        "events",
        "pays",
        F.array_sort("types").alias("types"),
    )
    progress = query.lastProgress or {}
    wm = (progress.get("eventTime") or {}).get("watermark") or "1970-01-01T00:00:00.000Z"
    wm_ts = F.lit(wm).cast("timestamp")
    events = distinct_events(spark, folder).select("event_id", "user_id", "event_type", "event_ts")
    active = events.where(F.col("event_ts") >= wm_ts - F.expr(f"INTERVAL {SESSION_GAP_SECONDS} SECONDS")).select(
        "user_id"
    ).distinct()
    open_sessions = app_sessions_of(events.join(active, "user_id", "left_semi")).where(F.col("session_end") >= wm_ts)
    return closed.unionByName(open_sessions.join(closed.select("user_id", "session_start"),
                                                 ["user_id", "session_start"], "left_anti"))
