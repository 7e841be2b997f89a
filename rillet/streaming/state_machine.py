"""The session state machine as a stream, with each user's state in Spark's state store.

Events land out of order, so a user's events wait in the state until the
watermark has passed them; then no earlier event can come any more and the
machine takes them in order of (event_ts, event_id).  Events that land after
their turn are set aside before.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rillet.plans.events import transition_table
from rillet.session import scratch_path, ship_library
from rillet.sources.tables import read_table
from rillet.streaming.events import EVENT_SCHEMA, split_late
from rillet.streaming.runner import run_until_done

VIOLATIONS = "user_id STRING, event_id BIGINT, state STRING, symbol STRING"
#: The machine's state, and the waiting events as three lists.
STATE = "state STRING, times ARRAY<BIGINT>, ids ARRAY<BIGINT>, symbols ARRAY<STRING>"


def advance(table: dict[tuple[str, str], str], user: str, state: str, events: list[tuple]) -> tuple[str, pd.DataFrame]:
    """Take ordered (time, id, symbol) events from ``state``: the state after them, and the violations."""
    broken = []
    for _, event_id, symbol in events:
        after = table.get((state, symbol))
        if after is None:
            broken.append((user, event_id, state, symbol))
        state = "idle" if after is None else after
    return state, pd.DataFrame(broken, columns=["user_id", "event_id", "state", "symbol"])


def stream_state_machine_violations(
    spark: SparkSession,
    folder: str,
    max_files_per_trigger: int | None = None,
    base: str | None = None,
    delay_seconds: int = 2 * 86_400,
) -> DataFrame:
    """Every app event that breaks the session state machine, found as the events arrive.

    Repeated events count once.  Events that land more than ``delay_seconds``
    behind the newest one before them come after their turn: they change no
    state and go to an output of their own (:func:`too_late_events`), however
    the input is cut into batches.  When the input
    ends, events still waiting are read from the state store and taken in one
    last step; the stored state keeps them, so a later run with the same
    ``base`` goes on as if there had been no end.
    """
    base = base or scratch_path(spark, "state_machine")
    table = transition_table(read_table(spark, folder, "state_transitions"))
    ship_library(spark)

    def take(key: tuple, frames: Iterator[pd.DataFrame], held: GroupState) -> Iterator[pd.DataFrame]:
        state, *lists = held.get if held.exists else ("idle", [], [], [])
        waiting = set(zip(*lists))
        for frame in frames:
            waiting |= set(zip(frame["time"].tolist(), frame["event_id"].tolist(), frame["event_type"].tolist()))
        passed = held.getCurrentWatermarkMs() * 1000
        due = sorted(e for e in waiting if e[0] <= passed)
        rest = sorted(e for e in waiting if e[0] > passed)
        state, broken = advance(table, key[0], state, due)
        held.update((state, *([e[i] for e in rest] for i in range(3))))
        if rest:
            held.setTimeoutTimestamp(rest[0][0] // 1000 + 1)
        yield broken

    on_time, _ = split_late(spark, folder, delay_seconds, max_files_per_trigger, f"{base}/split")
    events = (
        spark.readStream.schema(EVENT_SCHEMA).option("recursiveFileLookup", "true").parquet(on_time)
        .withWatermark("event_ts", f"{delay_seconds} seconds")
        .select("user_id", "event_id", "event_type", "event_ts", F.unix_micros("event_ts").alias("time"))
    )
    found = events.groupBy("user_id").applyInPandasWithState(
        take, VIOLATIONS, STATE, "append", GroupStateTimeout.EventTimeTimeout
    )
    run_until_done(found.writeStream.format("parquet").option("path", f"{base}/found"), f"{base}/checkpoint")

    def finish(frame: pd.DataFrame) -> pd.DataFrame:
        row = frame.iloc[0]
        return advance(table, row["user_id"], row["state"], list(zip(row["times"], row["ids"], row["symbols"])))[1]

    stored = spark.read.format("statestore").load(f"{base}/checkpoint")
    waiting = stored.select("key.user_id", "value.groupState.*").where(F.size("times") > 0)
    last = waiting.groupBy("user_id").applyInPandas(finish, VIOLATIONS)
    return spark.read.schema(VIOLATIONS).parquet(f"{base}/found").unionByName(last)


def too_late_events(spark: SparkSession, base: str) -> DataFrame:
    """The app events that a run with this ``base`` set aside, with ``behind_seconds``."""
    return spark.read.schema(EVENT_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{base}/split/late").drop("late")
