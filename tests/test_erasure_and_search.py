"""Stored tables after an erasure, and lookups in a stored search index."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq

from rillet.plans.erasure import erase_users, store, stored_tables
from rillet.session import scratch_path


def test_no_stored_file_names_an_erased_user(spark, odd):
    namespace = stored_tables(spark, odd)
    first = erase_users(spark, namespace, ("USER_00000007",)).collect()
    assert all(r.rows_erased > 0 and r.rows_before == r.rows_erased + r.rows_left for r in first)
    again = erase_users(spark, namespace, ("USER_00000007",)).collect()
    assert [(r.rows_before, r.rows_erased) for r in again] == [(r.rows_left, 0) for r in first]
    folder = spark.sql(f"DESCRIBE DATABASE {namespace}").where("info_name = 'Location'").first().info_value.removeprefix("file:")
    files = glob.glob(f"{folder}/**/*.parquet", recursive=True)
    assert files
    for path in files:
        table = pq.read_table(path, partitioning=None)
        for name in {"key", "value", "user_id", "props"} & set(table.column_names):
            for v in table[name].to_pylist():
                assert v is None or (b"USER_00000007" if isinstance(v, bytes) else "USER_00000007") not in v


def test_ids_are_whole_and_emptied_partitions_go(spark):
    # made-up messages: an id with a further digit is another user; one value is not UTF-8
    rows = [(b"U1", b"{}"), (b"U12", b"{}"), (None, b"\xff\xc3U1,"), (None, None), (None, b"U12 or U1")]
    name = "erasure_of_made_up_rows"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{scratch_path(spark, name)}'")
    store(spark.createDataFrame(rows, "key BINARY, value BINARY"), f"{name}.payment_messages", "key")
    store(spark.createDataFrame([("U1", None), ("U1", "x")], "user_id STRING, props STRING"), f"{name}.app_events", "user_id")
    counts = {r.table_name: (r.rows_before, r.rows_erased, r.rows_left) for r in erase_users(spark, name, ("U1",)).collect()}
    assert counts == {"payment_messages": (5, 3, 2), "app_events": (2, 2, 0)}
