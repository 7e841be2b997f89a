"""Published payments are whole topic records that ingest accepts."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from rillet.plans.payments import payments, publish_clean_payments
from rillet.sinks.topics import as_records
from rillet.sources.messages import PAYMENT_FIELDS, classify_messages


@pytest.mark.parametrize("table_set", ["small", "odd"])
def test_published_payments_are_accepted_again(spark, request, table_set):
    folder = request.getfixturevalue(table_set)
    published = publish_clean_payments(spark, folder).cache()
    assert published.columns == ["key", "value", *PAYMENT_FIELDS]
    rows = sorted(map(tuple, published.select(*PAYMENT_FIELDS).collect()))
    assert rows == sorted(map(tuple, payments(spark, folder, *PAYMENT_FIELDS).select(*PAYMENT_FIELDS).collect()))
    records = published.select(
        "key", "value", F.lit("clean").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"),
    )
    assert classify_messages(records).where("reason IS NOT NULL").isEmpty()
    for row in published.limit(50).collect():
        value = json.loads(bytes(row.value))
        assert bytes(row.key).decode() == value["user_id"]
        assert sorted(value) == sorted(PAYMENT_FIELDS) and isinstance(value["amount"], (int, float))


def test_records_of_odd_texts(spark):
    """Made-up texts with quotes, line breaks and wide characters."""
    texts = ['a "b" \\ \n\t', "\u00e9\u3000\U0001f600", ""]
    rows = spark.createDataFrame([(t, None) for t in texts], "k string, gone string")
    found = as_records(rows, "k", ["k", "gone"]).collect()
    assert [(bytes(r.key).decode(), json.loads(bytes(r.value))) for r in found] == [(t, {"k": t}) for t in texts]
