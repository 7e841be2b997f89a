"""Payment streams over a topic whose partitions arrive one after the other."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rillet.plans import lakehouse
from rillet.session import scratch_path
from rillet.sources.tables import read_table


@pytest.fixture(scope="module")
def by_partition(spark, small):
    """The topic as one file per partition, each read as a micro-batch."""
    folder = scratch_path(spark, "topic_by_partition")
    records = read_table(spark, small, "payment_messages")
    for (number,) in sorted(records.select("partition").distinct().collect()):
        part = records.where(F.col("partition") == number).coalesce(1)
        part.write.mode("append").parquet(f"{folder}/payment_messages.parquet")
    return folder


def counted(spark, frame_of, column: str):
    """``frame_of`` with a count of the rows that its ``column`` is computed for."""
    rows = spark.sparkContext.accumulator(0)

    def see(value):
        rows.add(1)
        return value

    def counting(*args):
        df = frame_of(*args)
        return df.withColumn(column, F.udf(see, df.schema[column].dataType)(column))

    return counting, rows


def test_two_loads_read_the_payments_once(spark, small, monkeypatch):
    expected = lakehouse.payments_once(read_table(spark, small, "payment_messages")).count()
    counting, rows = counted(spark, lakehouse.payments_once, "record_timestamp")
    monkeypatch.setattr(lakehouse, "payments_once", counting)
    lakehouse.overwrite_payment_partitions(spark, small)
    assert rows.value == expected
