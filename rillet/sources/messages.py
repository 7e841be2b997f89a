"""Payment messages from a topic: parse, validate, deduplicate.

Rows follow a message-broker reader's layout (``key``, ``value``, ``topic``,
``partition``, ``offset``, ``timestamp``, ``timestampType``).  A position
``(topic, partition, offset)`` may be delivered more than once with identical
content; a producer retry repeats a payment under a new offset.

* :func:`parse_messages` - every record as a typed row, bad ones included.
* :func:`classify_messages` - every record with its reject reason.
* :func:`valid_positions` - one row per valid position (the payments table).
* :func:`payments_once` - valid payments once per ``transaction_id``, the
  copy at the lowest ``(partition, offset)``.  Most reports start here.

Validation runs row by row before any shuffle, and only the typed columns
(never the raw value, which may carry kilobytes of notes) cross a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.functions.payments import event_time, reject_reason, typed_payment, with_parsed

POSITION = ["topic", "partition", "offset"]
PAYMENT_FIELDS = [
    "transaction_id",
    "user_id",
    "amount",
    "currency",
    "merchant",
    "transaction_time",
]


def _parsed(messages: DataFrame) -> DataFrame:
    """``messages`` with the typed fields of each value as struct ``t`` and its time as ``transaction_time``.

    Parsing is a step of its own (:func:`with_parsed`): no filter or check on
    the fields parses the document again, and the code generated for each
    step stays small enough for the JVM to compile it.
    """
    return with_parsed(messages, typed_payment(F.col("value")), "t").withColumn("transaction_time", event_time(F.col("t.time_text")))


def _fields() -> list:
    return [F.col("transaction_time" if c == "transaction_time" else f"t.{c}").alias(c) for c in PAYMENT_FIELDS]


def parse_messages(messages: DataFrame) -> DataFrame:
    """One typed row per record, repeats and bad records included."""
    return _parsed(messages).select(
        "partition",
        "offset",
        F.col("timestamp").alias("record_timestamp"),
        F.col("key").cast("string").alias("key_text"),
        F.col("t.parsed").alias("parsed"),
        *_fields(),
    )


def classify_messages(messages: DataFrame) -> DataFrame:
    """Every record with ``reason`` (NULL when valid) and its typed fields."""
    return _parsed(messages).select(
        *POSITION,
        "key",
        "value",
        F.col("timestamp").alias("record_timestamp"),
        reject_reason(F.col("t"), F.col("value"), F.col("transaction_time")).alias("reason"),
        *_fields(),
    )


def _first_where(columns: list[str], order: list[str], condition: str) -> "F.Column":
    """Value of ``columns`` on the row of least ``order`` among rows of the
    group meeting ``condition`` (an aggregate FILTER)."""
    return F.expr(
        f"min_by(struct({', '.join(columns)}), struct({', '.join(order)})) FILTER (WHERE {condition})"
    )


def valid_positions(messages: DataFrame) -> DataFrame:
    """One row per valid ``(topic, partition, offset)``, retries kept.

    Copies at one position are identical, so any copy may be kept.
    """
    keep = PAYMENT_FIELDS + ["record_timestamp"]
    return (
        classify_messages(messages)
        .groupBy(*POSITION)
        .agg(_first_where(keep, ["record_timestamp"], "reason IS NULL").alias("p"))
        .where(F.col("p").isNotNull())
        .select(*POSITION, *[F.col(f"p.{c}").alias(c) for c in keep])
    )


def payments_once(messages: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Valid payments kept once per ``transaction_id``, with ``fields`` beside
    it (all by default).  Only these and the position cross the shuffle.

    The kept copy is the one at the lowest ``(partition, offset)``.  One
    aggregation both drops redelivered positions and producer retries; keys
    are transaction ids, which are spread evenly however hot a user is.
    """
    keep = [c for c in fields or (*PAYMENT_FIELDS, "partition", "offset", "record_timestamp") if c != "transaction_id"]
    return (
        classify_messages(messages)
        .groupBy("transaction_id")
        .agg(_first_where(keep, ["partition", "offset"], "reason IS NULL").alias("p"))
        .where(F.col("p").isNotNull())
        .select("transaction_id", *[F.col(f"p.{c}").alias(c) for c in keep])
    )
