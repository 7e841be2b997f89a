"""Operators checked against brute-force forms on small made-up data.

Each data set has one hot key holding most rows, ties, NULLs and rows at
the same instant, so that the chunked (skew-safe) operators meet their
edge cases.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import norm
from rillet.operators.joins import asof_join, bounded_broadcast
from rillet.operators.ranking import exact_percentiles, rank_family
from rillet.operators.running import moving_range_sum, neighbours, running_totals
from rillet.plans import text
from rillet.plans.events import interval_pairs, sessionize

T0 = dt.datetime(2026, 10, 1)


def rows(df, cols=None):
    df = df.select(*(cols or df.columns))
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def made_up_payments(spark, n=400, seed=7):
    rnd = random.Random(seed)
    data = []
    for i in range(n):
        user = "hot" if rnd.random() < 0.6 else f"u{rnd.randint(1, 5)}"
        ts = T0 + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 5))
        amount = Decimal(rnd.choice([5, 10, 10, 25, 99.5, 300])).quantize(Decimal("0.01"))
        data.append((f"t{i:04d}", user, ts, amount))
    return spark.createDataFrame(data, "id STRING, user STRING, ts TIMESTAMP, amount DECIMAL(10,2)")


def test_running_totals_equal_plain_window(spark):
    df = made_up_payments(spark)
    got = running_totals(df, ["user"], F.to_date("ts"), [F.col("ts"), F.col("id")], {"total": F.col("amount")}, "n")
    w = Window.partitionBy("user").orderBy("ts", "id").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("*", F.row_number().over(w).cast("bigint").alias("n"), F.sum("amount").over(w).alias("total"))
    assert rows(got, ["id", "n", "total"]) == rows(want, ["id", "n", "total"])


def test_running_totals_sort_the_rows_once(spark):
    """The join takes the rows as the window sorted them; the two other sorts are of the chunks' summaries."""
    df = made_up_payments(spark)
    key = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(key, "-1")
    try:
        plan = running_totals(df, ["user"], F.to_date("ts"), [F.col("ts"), F.col("id")])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset(key)
    sorts = [line for line in plan.splitlines() if "- Sort [" in line]
    assert len(sorts) == 3, plan


def test_neighbours_equal_lag_and_lead(spark):
    df = made_up_payments(spark)
    got = neighbours(df, ["user"], F.to_date("ts"), [F.col("ts"), F.col("id")], ["id", "amount"])
    w = Window.partitionBy("user").orderBy("ts", "id")
    want = df.select(
        "id",
        F.lag("id").over(w).alias("prev_id"),
        F.lead("amount").over(w).alias("next_amount"),
        F.first("amount").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("first_amount"),
        F.row_number().over(w).alias("nth"),
    )
    cols = ["id", "prev_id", "next_amount", "first_amount", "nth"]
    assert rows(got, cols) == rows(want, cols)


def test_moving_range_sum_equals_brute_force(spark):
    df = made_up_payments(spark)
    got = moving_range_sum(df, ["user"], "ts", 86_400, F.col("amount"), "s", "c")
    pdf = df.toPandas()
    want = []
    for r in pdf.itertuples():
        w = pdf[(pdf.user == r.user) & (pdf.ts <= r.ts) & (pdf.ts >= r.ts - dt.timedelta(hours=24))]
        want.append((norm(r.id), norm(sum(w.amount)), norm(len(w))))
    assert rows(got, ["id", "s", "c"]) == sorted(want, key=repr)


def test_rank_family_equals_window_functions(spark):
    df = made_up_payments(spark)
    got = rank_family(df, ["user"], "amount", "id")
    w = Window.partitionBy("user").orderBy(F.col("amount").desc(), "id")
    v = Window.partitionBy("user").orderBy(F.col("amount").desc())
    want = df.select(
        "id",
        F.row_number().over(w).alias("row_num"),
        F.rank().over(v).alias("rnk"),
        F.dense_rank().over(v).alias("dense_rnk"),
        F.percent_rank().over(v).alias("pct_rank"),
        F.cume_dist().over(v).alias("cume"),
        F.ntile(4).over(w).alias("quartile"),
    )
    cols = ["id", "row_num", "rnk", "dense_rnk", "pct_rank", "cume", "quartile"]
    assert rows(got, cols) == rows(want, cols)


def test_exact_percentiles_equal_numpy(spark):
    df = made_up_payments(spark)
    got = {r.user: (r.p50, r.p95) for r in exact_percentiles(df, ["user"], "amount", {"p50": 0.5, "p95": 0.95}).collect()}
    pdf = df.toPandas()
    for user, group in pdf.groupby("user"):
        values = group.amount.astype(float).to_numpy()
        assert abs(got[user][0] - np.percentile(values, 50)) < 1e-9
        assert abs(got[user][1] - np.percentile(values, 95)) < 1e-9


def test_asof_join_equals_brute_force(spark):
    pays = made_up_payments(spark, n=200, seed=3).select("id", "user", "ts")
    rnd = random.Random(11)
    ev = [(i, "hot" if rnd.random() < 0.5 else f"u{rnd.randint(1, 6)}", T0 + dt.timedelta(minutes=rnd.randint(-600, 60 * 24 * 5)), f"k{i % 3}")
          for i in range(300)]
    # an event at the same instant as a payment counts, and the greater id wins a tie
    first = pays.first()
    ev += [(1000, first.user, first.ts, "same"), (1001, first.user, first.ts, "same-later")]
    events = spark.createDataFrame(ev, "event_id BIGINT, user STRING, event_ts TIMESTAMP, kind STRING")
    got = asof_join(pays, events, ["user"], "ts", "event_ts", "event_id", ["event_id", "kind"])
    pe = events.toPandas()
    want = []
    for r in pays.toPandas().itertuples():
        c = pe[(pe.user == r.user) & (pe.event_ts <= r.ts)].sort_values(["event_ts", "event_id"])
        last = c.iloc[-1] if len(c) else None
        want.append((norm(r.id), norm(None if last is None else int(last.event_id)), norm(None if last is None else last.kind)))
    assert rows(got, ["id", "event_id", "kind"]) == sorted(want, key=repr)


def test_interval_pairs_equal_brute_force(spark):
    rnd = random.Random(5)
    ev = [(i, "hot" if rnd.random() < 0.7 else "cold", T0 + dt.timedelta(seconds=rnd.randint(0, 7200)))
          for i in range(300)]
    left = spark.createDataFrame(ev[:150], "a BIGINT, user_id STRING, lt TIMESTAMP")
    right = spark.createDataFrame(ev[150:], "b BIGINT, user_id STRING, rt TIMESTAMP").withColumnRenamed("user_id", "ru")
    right = right.withColumnRenamed("ru", "user_id")
    got = interval_pairs(left, right, "user_id", "lt", "rt", 600).select("a", "b")
    want = [(norm(a), norm(b)) for a, u1, t1 in ev[:150] for b, u2, t2 in ev[150:]
            if u1 == u2 and t1 < t2 <= t1 + dt.timedelta(seconds=600)]
    assert rows(got) == sorted(want, key=repr)


def test_sessionize_equals_sequential_scan(spark):
    rnd = random.Random(9)
    ev = []
    for i in range(300):
        user = "hot" if rnd.random() < 0.8 else "cold"
        ev.append((i, user, "view", T0 + dt.timedelta(minutes=rnd.randint(0, 3 * 24 * 60))))
    # a gap of exactly 30 minutes does not split a session
    ev += [(900, "edge", "view", T0), (901, "edge", "pay", T0 + dt.timedelta(minutes=30))]
    df = spark.createDataFrame(ev, "event_id BIGINT, user_id STRING, event_type STRING, event_ts TIMESTAMP")
    got = {r.event_id: r.session_start for r in sessionize(df, chunk_seconds=3600).collect()}
    want = {}
    for user in {e[1] for e in ev}:
        seq = sorted((e for e in ev if e[1] == user), key=lambda e: (e[3], e[0]))
        start, prev = None, None
        for e in seq:
            if prev is None or (e[3] - prev) > dt.timedelta(minutes=30):
                start = e[3]
            want[e[0]] = start
            prev = e[3]
    assert got == want


def test_bounded_broadcast_checks_size(spark, capsys):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        facts = spark.range(1000).withColumnRenamed("id", "k")
        facts.join(bounded_broadcast(spark.range(10).withColumnRenamed("id", "k"), 50), "k").explain()
        assert "BroadcastHashJoin" in capsys.readouterr().out
        facts.join(bounded_broadcast(spark.range(100).withColumnRenamed("id", "k"), 50), "k").explain()
        assert "BroadcastHashJoin" not in capsys.readouterr().out
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_words_of_more_text_are_numbered_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(text, "CHARS_PER_TASK", 400)
    lines = [(f"f{i % 7}", i // 7, f"hot w{i} hot") for i in range(400)]
    found = text.occurrences(spark.createDataFrame(lines, text.LINE_SCHEMA))
    numbered = found.select("word", "count", F.spark_partition_id().alias("task")).collect()
    assert sorted(r["count"] for r in numbered if r.word == "hot") == list(range(1, 801))
    assert len({r.task for r in numbered}) > int(spark.conf.get("spark.sql.shuffle.partitions"))
