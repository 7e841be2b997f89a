"""Batch jobs over app events: classification, JSON props, sessions,
funnels and the session state machine.

Event rows repeated with the same ``event_id`` are identical copies and
count once.  Per-user sequences (sessions, state machine) are processed in
time chunks so that a very active user is split across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rillet.functions.payments import NUMBER_TYPE_PATTERN, with_json
from rillet.operators.joins import asof_join
from rillet.session import checkpoint_base, ship_library
from rillet.sources.tables import read_table, spread

HOUR_MICROS = 3_600_000_000
FUNNEL_WINDOW_SECONDS = 600
SESSION_GAP_SECONDS = 1800
# Most transitions a state machine table may list; the table is turned
# into a lookup that every task holds.
MAX_TRANSITIONS = 100_000


def distinct_events(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "app_events")).dropDuplicates(["event_id"])


def _number_field(j, name: str):
    kind = F.schema_of_variant(F.variant_get(j, f"$.{name}", "variant"))
    return F.when(F.regexp_like(kind, F.lit(NUMBER_TYPE_PATTERN)), F.try_variant_get(j, f"$.{name}", "double"))


def _string_field(j, name: str):
    kind = F.schema_of_variant(F.variant_get(j, f"$.{name}", "variant"))
    return F.when(kind == "STRING", F.try_variant_get(j, f"$.{name}", "string"))


def classify_app_events(spark: SparkSession, folder: str) -> DataFrame:
    """Kind of event, amount with a default, and landing lag class."""
    e = with_json(distinct_events(spark, folder), "props", "_j")
    lag_micros = F.unix_micros("ingested_at") - F.unix_micros("event_ts")
    amount = _number_field(F.col("_j"), "amount")
    t = F.col("event_type")
    return e.select(
        "event_id",
        F.when(t.isin("pay", "pay_failed"), "money")
        .when(t.isin("login", "logout"), "session")
        .when(t == "error", "problem")
        .otherwise("browse")
        .alias("kind"),
        amount.alias("amount"),
        F.coalesce(amount, F.lit(0.0)).alias("amount_or_zero"),
        F.when(lag_micros > HOUR_MICROS, "late").otherwise("ok").alias("lag_class"),
        (lag_micros / F.lit(1_000_000)).cast("long").alias("lag_seconds"),
    )


def extract_event_props(spark: SparkSession, folder: str) -> DataFrame:
    """Events per (event_type, screen) with amount totals from JSON props."""
    e = with_json(distinct_events(spark, folder).select("event_type", "props"), "props", "_j")
    amount = _number_field(F.col("_j"), "amount")
    return (
        e.select("event_type", _string_field(F.col("_j"), "screen").alias("screen"), amount.alias("amount"))
        .groupBy("event_type", "screen")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count("amount").alias("with_amount"),
            F.sum("amount").alias("amount_total"),
        )
    )


def event_time_text_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Event times as whole-second text and parsed back."""
    e = read_table(spark, folder, "app_events")
    text = F.date_format("event_ts", "yyyy-MM-dd HH:mm:ss")
    return e.select(
        "event_id",
        text.alias("ts_text"),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")).alias("ts_back"),
    )


def sessionize(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS,
               chunk_seconds: int = 3600) -> DataFrame:
    """Adds ``session_start`` to each event: sessions of a user split where
    the gap to the previous event exceeds ``gap_seconds``.

    Each user's events are cut into time chunks.  Inside a chunk a window
    finds the session starts; one summary row per chunk carries the last
    event time and last session start into later chunks.
    """
    gap = gap_seconds * 1_000_000
    ts = F.unix_micros("event_ts")
    base = events.select("*", F.floor(ts / F.lit(chunk_seconds * 1_000_000)).alias("_chunk"))
    inside = Window.partitionBy("user_id", "_chunk").orderBy("event_ts", "event_id")
    marked = base.select(
        "*",
        (ts - F.unix_micros(F.lag("event_ts").over(inside)) > gap).alias("_inner_start"),
    )
    summary = marked.groupBy("user_id", "_chunk").agg(
        F.min("event_ts").alias("_first"),
        F.max("event_ts").alias("_last"),
        F.max(F.when(F.col("_inner_start"), F.col("event_ts"))).alias("_last_inner_start"),
    )
    by_chunk = Window.partitionBy("user_id").orderBy("_chunk")
    prev_last = F.lag("_last").over(by_chunk)
    first_starts = prev_last.isNull() | (
        F.unix_micros("_first") - F.unix_micros(prev_last) > gap
    )
    s1 = summary.select("*", first_starts.alias("_first_starts"))
    chunk_last_start = F.coalesce(
        F.col("_last_inner_start"), F.when(F.col("_first_starts"), F.col("_first"))
    )
    s2 = s1.select(
        "user_id",
        "_chunk",
        "_first_starts",
        F.last(chunk_last_start, ignorenulls=True)
        .over(by_chunk.rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carry"),
    )
    joined = marked.join(s2, ["user_id", "_chunk"])
    is_first = F.row_number().over(inside) == 1
    start_here = F.when(
        F.col("_inner_start") | (is_first & F.col("_first_starts")), F.col("event_ts")
    )
    j2 = joined.select("*", start_here.alias("_start_here"))
    running = F.last("_start_here", ignorenulls=True).over(
        inside.rowsBetween(Window.unboundedPreceding, 0)
    )
    return j2.select(
        *events.columns, F.coalesce(running, F.col("_carry")).alias("session_start")
    )


def app_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions split by 30 minutes of inactivity, one summary row each."""
    return app_sessions_of(distinct_events(spark, folder).select("event_id", "user_id", "event_type", "event_ts"))


def app_sessions_of(events: DataFrame) -> DataFrame:
    """One summary row per session of ``events`` (distinct app events)."""
    s = sessionize(events)
    return s.groupBy("user_id", "session_start").agg(
        (F.max("event_ts") + F.expr(f"INTERVAL {SESSION_GAP_SECONDS} SECONDS")).alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == "pay").alias("pays"),
        F.array_sort(F.collect_set("event_type")).alias("types"),
    )


def interval_pairs(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
                   width_seconds: int) -> DataFrame:
    """Pairs with equal ``key`` and left_time < right_time <= left_time + width.

    Both sides are bucketed by ``width``; a left row joins the right rows of
    its own and the next bucket, an equi-join that never pairs rows further
    apart than two buckets.
    """
    width = width_seconds * 1_000_000
    lb = F.floor(F.unix_micros(left_time) / F.lit(width))
    l2 = left.select("*", F.explode(F.array(lb, lb + 1)).alias("_b"))
    r2 = right.select("*", F.floor(F.unix_micros(right_time) / F.lit(width)).alias("_b"))
    cond = (
        (l2[key] == r2[key])
        & (l2["_b"] == r2["_b"])
        & (l2[left_time] < r2[right_time])
        & (F.unix_micros(r2[right_time]) - F.unix_micros(l2[left_time]) <= width)
    )
    return l2.join(r2, cond).drop(l2["_b"]).drop(r2["_b"])


def payment_funnel_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily checkout-to-payment funnel."""
    e = distinct_events(spark, folder).select("event_id", "user_id", "event_type", "event_ts")
    daily = e.groupBy(F.to_date("event_ts").alias("day")).agg(
        F.count_distinct("user_id").alias("active_users"),
        F.count_distinct(F.when(F.col("event_type") == "checkout", F.col("user_id"))).alias("checkout_users"),
        F.count_distinct(F.when(F.col("event_type") == "pay", F.col("user_id"))).alias("pay_users"),
    )
    # Only the last checkout before each pay matters, so no pairs are built.
    pays = e.where(F.col("event_type") == "pay").select("user_id", "event_ts")
    checkouts = e.where(F.col("event_type") == "checkout").select(
        "user_id", "event_id", F.col("event_ts").alias("checkout_ts"),
        (F.col("event_ts") + F.expr("INTERVAL 1 MICROSECOND")).alias("after"),
    )
    paid_from = asof_join(pays, checkouts, ["user_id"], "event_ts", "after", "event_id", ["checkout_ts"])
    waited = F.unix_micros("event_ts") - F.unix_micros("checkout_ts")
    converted = (
        paid_from.where(waited <= FUNNEL_WINDOW_SECONDS * 1_000_000)
        .select(F.to_date("event_ts").alias("day"), "user_id")
        .groupBy("day")
        .agg(F.count_distinct("user_id").alias("converted_users"))
    )
    return daily.join(converted, "day", "left").select(
        "day",
        "active_users",
        "checkout_users",
        "pay_users",
        F.coalesce("converted_users", F.lit(0)).alias("converted_users"),
        F.when(
            F.col("checkout_users") > 0,
            F.coalesce("converted_users", F.lit(0)) / F.col("checkout_users"),
        ).cast("double").alias("conversion"),
    )


# ---------------------------------------------------------------- state machine

def transition_table(transitions: DataFrame) -> dict[tuple[str, str], str]:
    """The transition table as a lookup, after checking its size."""
    rows = transitions.select("state", "symbol", "next_state").limit(MAX_TRANSITIONS + 1).collect()
    if len(rows) > MAX_TRANSITIONS:
        raise ValueError("state transition table too large to hold in every task")
    return {(r.state, r.symbol): r.next_state for r in rows}


def state_machine_violations_of(events: DataFrame, transitions: DataFrame,
                                chunk_seconds: int = 3600) -> DataFrame:
    """Events that break the transition table, per user in (ts, id) order.

    The machine's state after a chunk of events depends only on its state
    before it, and there are few states.  One Python pass runs each
    (user, time chunk) from every possible start state, keeping the end
    state and the violations of each run; a native step then chains the
    small per-chunk summaries of each user in chunk order to find every
    chunk's true start state, and keeps the violations of that run.  A busy
    user is thus spread over many tasks, and only one summary row per chunk
    is ordered per user.
    """
    table = transition_table(transitions)
    states = sorted({"idle"} | {s for s, _ in table} | set(table.values()))
    chunk = F.floor(F.unix_seconds("event_ts") / F.lit(chunk_seconds)).alias("chunk")
    ev = events.select("user_id", chunk, "event_id", "event_type", "event_ts")
    violations = "array<struct<event_id: bigint, state: string, symbol: string>>"
    columns = f"user_id string, chunk bigint, start string, end string, violations {violations}"
    schema = to_arrow_schema(StructType.fromDDL(columns))

    def run_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows in order of user, chunk and time; only the current chunk is held."""
        current, state, broken = None, {}, {}

        def result() -> list[dict]:
            return [
                {"user_id": current[0], "chunk": current[1], "start": s, "end": state[s], "violations": broken[s]}
                for s in state
            ]

        for batch in batches:
            done: list[dict] = []
            for user, part, event_id, symbol in zip(*(c.to_pylist() for c in batch.columns[:4])):
                if (user, part) != current:
                    done += result()
                    current, state, broken = (user, part), {s: s for s in states}, {s: [] for s in states}
                for start, before in state.items():
                    after = table.get((before, symbol))
                    if after is None:
                        broken[start].append({"event_id": event_id, "state": before, "symbol": symbol})
                    state[start] = "idle" if after is None else after
            yield pa.RecordBatch.from_pylist(done, schema)
        yield pa.RecordBatch.from_pylist(result(), schema)

    ship_library(events.sparkSession)
    checkpoint_base(events.sparkSession)
    ordered = ev.repartition("user_id", "chunk").sortWithinPartitions("user_id", "chunk", "event_ts", "event_id")
    runs = ordered.mapInArrow(run_chunks, columns).checkpoint()
    per_chunk = runs.groupBy("user_id", "chunk").agg(
        F.collect_list(F.struct("start", "end")).alias("ends")
    )
    chained = (
        per_chunk.groupBy("user_id")
        .agg(F.sort_array(F.collect_list(F.struct("chunk", "ends"))).alias("chunks"))
        .select(
            "user_id",
            F.aggregate(
                "chunks",
                F.struct(F.lit("idle").alias("state"),
                         F.array().cast("array<struct<chunk:bigint,start:string>>").alias("starts")),
                lambda acc, c: F.struct(
                    F.element_at(F.filter(c["ends"], lambda e: e["start"] == acc["state"]), 1)["end"].alias("state"),
                    F.concat(acc["starts"], F.array(F.struct(c["chunk"].alias("chunk"), acc["state"].alias("start")))).alias("starts"),
                ),
            )["starts"].alias("starts"),
        )
        .select("user_id", F.explode("starts").alias("s"))
        .select("user_id", "s.chunk", "s.start")
    )
    return (
        runs.join(chained, ["user_id", "chunk", "start"])
        .select("user_id", F.explode("violations").alias("v"))
        .select("user_id", "v.event_id", "v.state", "v.symbol")
    )


def state_machine_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Every app event that breaks the session state machine."""
    events = distinct_events(spark, folder)
    transitions = read_table(spark, folder, "state_transitions")
    return state_machine_violations_of(events, transitions)
