"""Table sinks and scan spreading."""

from __future__ import annotations

import uuid

import pytest

from rillet.plans.lakehouse import catalog_table_scan
from rillet.session import scratch_path
from rillet.sinks.files import read_csv, write_csv
from rillet.sources.tables import spread
from rillet.streaming.runner import BatchPartitionedTable, BatchStateTable


def test_replayed_batch_replaces_its_rows(spark):
    namespace = f"sink_test_{uuid.uuid4().hex[:8]}"
    base = scratch_path(spark, "sink_test")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{base}/{namespace}.db'")
    table = BatchPartitionedTable(spark, f"{namespace}.t", f"{base}/t", "k BIGINT, v STRING")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k BIGINT, v STRING")
    table.write(rows, "w1", 0)
    table.write(rows, "w1", 0)  # the same batch again, as after a failure
    table.write(spark.createDataFrame([(3, "c")], "k BIGINT, v STRING"), "w2", 0)
    table.write(spark.createDataFrame([], "k BIGINT, v STRING"), "w1", 1)  # an empty batch removes nothing
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, "a"), (2, "b"), (3, "c")]


def test_state_versions_read_the_newest_below(spark):
    state = BatchStateTable(spark, scratch_path(spark, "state_test"), "k STRING, n BIGINT")
    assert state.before(0).count() == 0
    state.write(0, spark.createDataFrame([("a", 1)], "k STRING, n BIGINT"))
    state.write(1, spark.createDataFrame([("a", 2)], "k STRING, n BIGINT"))
    assert [r.n for r in state.before(1).collect()] == [1]
    assert [r.n for r in state.before(5).collect()] == [2]
    assert [r.n for r in state.latest().collect()] == [2]


def test_csv_keeps_texts_that_look_like_its_null_marker(spark):
    texts = [None, "", "\u0001\u0000", "\u0001", "\u0001\u0001\u0000", ' a,"b" ']
    path = scratch_path(spark, "csv_test")
    write_csv(spark.createDataFrame(list(enumerate(texts)), "i INT, s STRING"), path)
    assert [r.s for r in read_csv(spark, path, "i INT, s STRING").orderBy("i").collect()] == texts


def test_spread_leaves_well_split_inputs_alone(spark):
    parallelism = spark.sparkContext.defaultParallelism
    one = spark.range(1000).coalesce(1)
    many = spark.range(0, 1000, 1, parallelism * 2)
    assert spread(one).rdd.getNumPartitions() == parallelism
    assert spread(many).rdd.getNumPartitions() == parallelism * 2


def test_only_marked_catalog_tables_are_replaced(spark, small):
    assert catalog_table_scan(spark, small, "scan_twice").count() == catalog_table_scan(spark, small, "scan_twice").count() > 0
    spark.sql(f"CREATE DATABASE scan_taken LOCATION '{scratch_path(spark, 'scan_taken')}'")
    spark.sql("CREATE TABLE scan_taken.table_files (a INT) USING parquet")
    with pytest.raises(ValueError):
        catalog_table_scan(spark, small, "scan_taken")
    assert spark.table("scan_taken.table_files").columns == ["a"]
