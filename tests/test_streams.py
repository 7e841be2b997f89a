"""Streams equal their batch form over several micro-batches and after a
stop and restart from the checkpoint.

The landing folders are built from the generated tables, split into files
in arrival order; each file is one micro-batch.
"""

from __future__ import annotations

import os
import tempfile
import time

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import diff, duck, rows_of_duck, rows_of_spark, same
from rillet.plans.events import state_machine_violations
from rillet.plans.events_sql import EVENT_WINDOWS_WATERMARK_SQL, LATE_EVENT_SPLIT_SQL
from rillet.sources.tables import read_table
from rillet.streaming import events as stream_events
from rillet.streaming.state_machine import stream_state_machine_violations, too_late_events


def landing(spark, source: str, table: str, order: list[str], parts: int) -> tuple[str, list]:
    """A new folder, and ``table`` cut into ``parts`` chunks in ``order``."""
    df = read_table(spark, source, table).withColumn("_r", F.ntile(parts).over(Window.orderBy(*order)))
    chunks = [df.where(F.col("_r") == i + 1).drop("_r") for i in range(parts)]
    folder = tempfile.mkdtemp(prefix="landing-")
    return folder, chunks


def drop(folder: str, table: str, chunk) -> None:
    chunk.coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{table}.parquet"))
    time.sleep(0.05)


def check(spark, got, folder, sql):
    want = rows_of_duck(duck(folder), sql)
    have = rows_of_spark(got)
    assert same(have, want), diff(have, want)


def test_late_rows_and_windows_over_batches(spark, odd):
    folder, chunks = landing(spark, odd, "app_events", ["ingested_at", "event_id"], 4)
    for c in chunks:
        drop(folder, "app_events", c)
    got = stream_events.late_event_split(spark, folder, max_files_per_trigger=1)
    check(spark, got, folder, LATE_EVENT_SPLIT_SQL)
    windows = stream_events.event_windows_watermark(spark, folder, max_files_per_trigger=1)
    check(spark, windows, folder, EVENT_WINDOWS_WATERMARK_SQL)


def test_stream_sessions_keep_an_exact_gap_together(spark):
    import datetime as dt

    # made-up app events: a gap of exactly 30 minutes, then one of 31 minutes;
    # a second file days later moves the watermark so the first sessions close
    t0 = dt.datetime(2026, 10, 1, 8, 0)
    schema = "event_id BIGINT, user_id STRING, event_type STRING, event_ts TIMESTAMP, ingested_at TIMESTAMP, props STRING"
    first = [(1, "u", "login", t0, t0, None), (2, "u", "pay", t0 + dt.timedelta(minutes=30), t0, None),
             (3, "u", "view", t0 + dt.timedelta(minutes=61), t0, None), (3, "u", "view", t0 + dt.timedelta(minutes=61), t0, None)]
    later = t0 + dt.timedelta(days=5)
    second = [(4, "v", "view", later, later, None)]
    folder = tempfile.mkdtemp(prefix="landing-")
    drop(folder, "app_events", spark.createDataFrame(first, schema))
    drop(folder, "app_events", spark.createDataFrame(second, schema))
    rows = {(r.user_id, r.session_start): (r.events, r.pays, list(r.types))
            for r in stream_events.stream_app_sessions(spark, folder, max_files_per_trigger=1).collect()}
    assert rows == {
        ("u", t0): (2, 1, ["login", "pay"]),
        ("u", t0 + dt.timedelta(minutes=61)): (1, 0, ["view"]),
        ("v", later): (1, 0, ["view"]),
    }


def test_pays_are_compared_with_checkouts_of_near_slots_only(spark):
    """Made-up events of one busy user, some exactly ten minutes apart."""
    checkouts, pays = [(i, 420 * i) for i in range(60)], [(i, 300 * i) for i in range(90)]

    def side(events, name, prefix):
        rows = spark.createDataFrame(events, f"{name} long, at long")
        return rows.select(name, F.lit("busy").alias(f"{prefix}_user"), F.timestamp_seconds("at").alias(f"{prefix}_ts"))

    found = stream_events.pays_after_checkouts(side(checkouts, "checkout_id", "c"), side(pays, "pay_id", "p"))
    pairs = sorted(map(tuple, found.select("checkout_id", "pay_id").collect()))
    assert pairs == [(c, p) for c, at in checkouts for p, then in pays if at < then <= at + 600]
    plan = found._jdf.queryExecution().sparkPlan().toString()
    keys = next(line for line in plan.splitlines() if "Join" in line)
    assert "c_slot" in keys.split("]")[0]


def test_state_machine_stream_equals_batch_after_restart(spark, odd):
    folder, chunks = landing(spark, odd, "app_events", ["ingested_at", "event_id"], 3)
    read_table(spark, odd, "state_transitions").write.parquet(os.path.join(folder, "state_transitions.parquet"))
    base = tempfile.mkdtemp(prefix="machine-")
    drop(folder, "app_events", chunks[0])
    drop(folder, "app_events", chunks[1])
    stream_state_machine_violations(spark, folder, max_files_per_trigger=1, base=base)
    drop(folder, "app_events", chunks[2])
    got = stream_state_machine_violations(spark, folder, max_files_per_trigger=1, base=base).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, state_machine_violations(spark, odd).collect())) != []


def test_running_maximum_equals_a_plain_scan(spark):
    import datetime as dt
    import random

    # made-up arrivals over three hours, many in the same second
    draw, t0 = random.Random(4), dt.datetime(2026, 10, 1)
    rows = [(i, t0 + dt.timedelta(milliseconds=500 * draw.randint(0, 21_600)), t0 + dt.timedelta(seconds=draw.randint(0, 9000)))
            for i in range(500)]
    df = spark.createDataFrame(rows, "id INT, arrived TIMESTAMP, happened TIMESTAMP")
    prior = t0 + dt.timedelta(seconds=60)
    got = {r.id: r._prev_max for r in stream_events.behind_max(df, "arrived", "happened", F.lit(prior)).collect()}
    assert got == {i: max([prior, *(h for _, b, h in rows if b < a)]) for i, a, _ in rows}


def late_pay(spark, tmp_path) -> str:
    """Made-up events, one file each: a ``pay`` lands five days after its turn, and one event is delivered twice."""
    rows = [
        (1, "login", "2026-10-01 10:00:00", "2026-10-01 10:00:01"), (2, "view", "2026-10-01 10:01:00", "2026-10-01 10:01:01"),
        (3, "view", "2026-10-06 10:00:00", "2026-10-06 10:00:01"), (4, "pay", "2026-10-01 10:02:00", "2026-10-06 10:00:02"),
        (3, "view", "2026-10-06 10:00:00", "2026-10-06 10:00:03"),
    ]
    folder = str(tmp_path / "tables")
    for event, kind, happened, landed in rows:
        one = spark.createDataFrame([(event, "u", kind, happened, landed, None)], "event_id long, user_id string, event_type string, a string, b string, props string")
        one = one.select("event_id", "user_id", "event_type", F.to_timestamp("a").alias("event_ts"), F.to_timestamp("b").alias("ingested_at"), "props")
        one.coalesce(1).write.mode("append").parquet(f"{folder}/app_events.parquet")
        time.sleep(0.01)
    return folder


def test_events_days_late_are_loaded_once(spark, tmp_path):
    folder = late_pay(spark, tmp_path)
    base = str(tmp_path / "load")
    table = stream_events.app_events_table(spark, base)
    stream_events.load_events(spark, folder, table, f"{base}/checkpoint", max_files_per_trigger=1)
    assert sorted(r.event_id for r in table.read().collect()) == [1, 2, 3, 4]


def test_too_late_events_change_no_state(spark, tmp_path, small):
    folder = late_pay(spark, tmp_path)
    read_table(spark, small, "state_transitions").write.parquet(f"{folder}/state_transitions.parquet")
    for files in (None, 1):
        base = str(tmp_path / f"machine{files}")
        found = stream_state_machine_violations(spark, folder, files, base).collect()
        assert [r.event_id for r in found] == []
        assert [r.event_id for r in too_late_events(spark, base).collect()] == [4]
