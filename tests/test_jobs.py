"""Jobs without a fixed result, checked by their laws or a brute-force form."""

from __future__ import annotations

import datetime as dt
import math
import unicodedata

import pytest
from pyspark.sql import functions as F

from rillet.functions.names import merchant_key
from rillet.plans import events, lakehouse, ledger, lineage, payments, text
from rillet.session import scratch_path
from rillet.sinks.files import write_rolling_files
from rillet.sources.tables import read_table


def test_approx_top_tokens_within_bounds(spark, odd):
    exact = {r.word: r["count"] for r in text.count_words(read_table(spark, odd, "text_lines")).collect()}
    n = sum(exact.values())
    got = {r.word: r.est_count for r in text.approx_top_tokens(spark, odd).collect()}
    assert len(got) <= 100
    for word, est in got.items():
        assert abs(est - exact[word]) <= 0.001 * n
        assert exact[word] >= 0.01 * n - 0.002 * n
    for word, c in exact.items():
        if c > 0.01 * n:
            assert word in got


def test_approx_distinct_payers_within_five_percent(spark, odd):
    approx = {r.merchant_id: r.approx_payers for r in payments.approx_distinct_payers(spark, odd).collect()}
    exact = {r.merchant_id: r.payers for r in payments.distinct_payers_per_merchant(spark, odd).collect()}
    assert approx.keys() == exact.keys()
    for k, v in exact.items():
        assert approx[k] >= 1 and abs(approx[k] - v) <= 0.05 * v


def test_approx_quantiles_rank_law(spark, odd):
    p = payments.payments(spark, odd).select("currency", "amount").toPandas()
    for r in payments.approx_amount_quantiles(spark, odd).collect():
        values = sorted(p[p.currency == r.currency].amount)
        n = len(values)
        assert r.payments == n
        for f, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(f * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_python_udf_merchant_key_matches_python(spark, odd):
    rows = payments.python_udf_merchant_key(spark, odd).collect()
    assert rows and all(r.merchant_key == merchant_key(r.raw) for r in rows)
    decomposed = unicodedata.normalize("NFD", "Café")
    assert merchant_key(decomposed) == merchant_key(" CAFÉ ")


def test_python_reduce_equals_builtin(spark, small):
    got = {r.user_id: tuple(r)[1:] for r in payments.python_reduce_per_key(spark, small).collect()}
    p = payments.payments(spark, small)
    want = {r.user_id: tuple(r)[1:] for r in p.groupBy("user_id").agg(
        F.count(F.lit(1)), F.max("amount"), F.min("transaction_time")).collect()}
    assert got == want


def test_rolling_files_respect_bound_and_names(spark, small):
    lines = read_table(spark, small, "text_lines").where(F.col("line").isNotNull())
    out = scratch_path(spark, "rolling_test")
    names = write_rolling_files(lines, "line", out, 50, "prefix", ".ext")
    back = spark.read.text(out).select(F.col("_metadata.file_name").alias("f"), F.col("value").alias("line"))
    per_file = {r.f: r["count"] for r in back.groupBy("f").count().collect()}
    assert set(per_file) == set(names)
    assert all(f.startswith("prefix") and f.endswith(".ext") for f in names)
    assert max(per_file.values()) <= 50 and len(per_file) > 1
    assert sorted(r.line for r in back.collect()) == sorted(r.line for r in lines.collect())


def test_state_machine_chunks_do_not_change_result(spark, odd):
    ev = events.distinct_events(spark, odd)
    tr = read_table(spark, odd, "state_transitions")
    by_hour = {tuple(r) for r in events.state_machine_violations_of(ev, tr, chunk_seconds=3600).collect()}
    whole = {tuple(r) for r in events.state_machine_violations_of(ev, tr, chunk_seconds=10**9).collect()}
    assert by_hour == whole and by_hour


def test_components_with_made_up_cycles(spark):
    # made-up lineage graph: a 3-cycle, a self-loop, a 2-cycle and a chain
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("d", "d"), ("e", "f"), ("f", "e"), ("f", "g"),
             ("g", "h")]
    df = spark.createDataFrame(edges, "source STRING, target STRING")
    got = {r.dataset: r.component for r in lineage.strongly_connected(df).collect()}
    assert got["a"] == got["b"] == got["c"] == "a"
    assert got["e"] == got["f"] == "e"
    assert got["g"] == "g" and got["h"] == "h" and got["d"] == "d"
    roots = spark.createDataFrame([("a",)], "dataset STRING")
    depth = {r.dataset: r.depth for r in lineage.reachable(df, roots).collect()}
    assert depth == {"a": 0, "b": 1, "c": 2, "d": 3}


def test_event_time_round_trip_truncates(spark, small):
    rows = events.event_time_text_round_trip(spark, small).collect()
    src = {r.event_id: r.event_ts for r in read_table(spark, small, "app_events").collect()}
    for r in rows:
        assert r.ts_back == src[r.event_id].replace(microsecond=0)
        assert len(r.ts_text) == 19 and isinstance(r.ts_back, dt.datetime)


def test_snapshot_reads_and_rollback(spark, small):
    from rillet.plans.versions import table_time_travel

    rows = table_time_travel(spark, small).collect()
    exports = read_table(spark, small, "account_snapshots").dropDuplicates(["snapshot_id", "account_id"])
    first = {(r.account_id, r.balance) for r in exports.where("snapshot_id = 1").collect()}
    as_of = {(r.account_id, r.balance) for r in rows if r.read == "as_of_time"}
    current = {(r.account_id, r.balance) for r in rows if r.read == "current"}
    assert as_of == first and current == first
    assert {r.snapshot_id for r in rows if r.read == "current"} == {3}


def test_concurrent_writers_share_one_table(spark, small):
    from rillet.streaming.events import concurrent_stream_writers
    from rillet.sources.messages import valid_positions

    got = concurrent_stream_writers(spark, small)
    counts = {r.source: r["count"] for r in got.groupBy("source").count().collect()}
    events = read_table(spark, small, "app_events").dropDuplicates(["event_id"]).count()
    positions = valid_positions(read_table(spark, small, "payment_messages")).count()
    assert counts["app"] == events and counts["payments"] == positions


def test_profiles_equal_pandas(spark, odd):
    got = {(r.table_name, r.column_name): r for r in lakehouse.profile_tables(spark, odd).collect()}
    for table in ("app_events", "merchants"):
        frame = read_table(spark, odd, table).toPandas()
        for column in frame.columns:
            r, values = got.pop((table, column)), frame[column].dropna()
            assert (r.rows, r.nulls, r.distinct_values) == (len(frame), frame[column].isna().sum(), values.nunique())
            if column.endswith("_id"):
                assert (r.min_value, r.max_value) == (str(values.min()), str(values.max()))
    assert not got


# made-up changes of one account: inserted, updated, deleted
CHANGES = [
    (1, 7, 1, "+I", "ann", 5, dt.datetime(2026, 10, 1)), (2, 7, 2, "-U", "ann", 5, dt.datetime(2026, 10, 2)),
    (3, 7, 2, "+U", "ann", 9, dt.datetime(2026, 10, 2)), (4, 7, 3, "-D", "ann", 9, dt.datetime(2026, 10, 3)),
]


def change_feed(spark, rows):
    schema = "change_id BIGINT, account_id BIGINT, seq BIGINT, op STRING, holder STRING, balance INT, committed_at TIMESTAMP"
    return spark.createDataFrame(rows, schema).withColumn("balance", F.col("balance").cast("decimal(14,2)")).withColumn(
        "currency", F.lit("EUR"))


def test_accounts_as_of_a_time(spark):
    feed = change_feed(spark, CHANGES)
    balances = [[int(r.balance) for r in ledger.materialize(feed, as_of).collect()]
                for as_of in ("2026-09-30", "2026-10-01", "2026-10-02", "2026-10-03", None)]
    assert balances == [[], [5], [9], [], []]


def test_clashing_change_keys_are_refused(spark):
    ledger.check_unique_change_keys(change_feed(spark, CHANGES))
    with pytest.raises(ValueError):
        ledger.check_unique_change_keys(change_feed(spark, [*CHANGES, (5, 7, 1, "+I", "bob", 5, dt.datetime(2026, 10, 1))]))


def test_round_trip_drops_its_table_and_schema(spark, small):
    before = {d.name for d in spark.catalog.listDatabases()}
    assert lakehouse.sql_table_round_trip(spark, small).count() == read_table(spark, small, "merchants").count() + 2
    assert {d.name for d in spark.catalog.listDatabases()} == before


def test_set_queries_shuffle_only_what_they_need(spark, small, capsys):
    payments.users_in_events_or_payments(spark, small).explain()
    plan = capsys.readouterr().out
    assert "min_by" in plan and "record_timestamp" not in plan.split("partial_min_by")[1].split(")")[0]
