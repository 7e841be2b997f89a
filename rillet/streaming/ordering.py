"""Payments of a topic handed on in time order, whatever order its partitions arrive in.

A topic's partitions are read at different speeds, so arrival order says
little about time.  Payments wait in a table until every partition has passed
their hour by ``delay_hours``; only then is the hour released, in one piece
and with each transaction once.  Producer retries arrive within that delay,
so released payments need to be compared only with those of nearby hours:
the Parquet statistics of the hour column keep other row groups unread.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.sources.messages import PAYMENT_FIELDS, valid_positions
from rillet.sources.tables import spread
from rillet.streaming.runner import BatchStateTable, foreach_batch

BEGINNING = -(2**62)


def hour_of(time: str) -> Column:
    """Whole hours since 1970 of timestamp column ``time``."""
    return F.floor(F.unix_seconds(F.col(time)) / 3600).cast("long")


def _first_copies(stored: DataFrame) -> DataFrame:
    """One row per transaction id: the copy at the lowest partition and offset."""
    row = F.struct("partition", "offset", *[c for c in stored.columns if c not in ("transaction_id", "partition", "offset")])
    return stored.groupBy("transaction_id").agg(F.min_by(row, F.struct("partition", "offset")).alias("p")).select("transaction_id", "p.*")


class HourlyRelease:
    """Holds payments back until all ``partitions`` of their topic have passed their hour.

    Steps are numbered in rising order; a step that is repeated after a
    failure writes the same again.  What arrives after its hour was released
    is released with the step that brings it, never lost.
    """

    def __init__(self, spark: SparkSession, path: str, partitions: int, delay_hours: int = 1):
        self.spark, self.partitions, self.delay = spark, partitions, delay_hours
        # One row per topic partition: the hour it has reached.  All hours before ``released`` are out.
        self.clocks = BatchStateTable(spark, f"{path}/clocks", "partition INT, clock BIGINT, released BIGINT, step BIGINT")
        self.waiting, self.out = f"{path}/waiting", f"{path}/released"

    def add(self, records: DataFrame, step: int, emit: Callable[[DataFrame, int], None]) -> None:
        """Store the topic records of one micro-batch and ``emit`` what may leave with them."""
        before = self.clocks.before(step).collect()
        valid_positions(spread(records)).withColumn("hour", hour_of("record_timestamp")).write.mode("overwrite").parquet(
            f"{self.waiting}/batch={step}"
        )
        clocks = {r.partition: r.clock for r in before}
        released = max((r.released for r in before), default=BEGINNING)
        hour, oldest = hour_of("timestamp"), None
        for r in records.groupBy("partition").agg(F.min(hour).alias("low"), F.max(hour).alias("high")).collect():
            clocks[r.partition] = max(r.high, clocks.get(r.partition, BEGINNING))
            oldest = r.low if oldest is None else min(oldest, r.low)
        if oldest is None:
            return
        ready = min(clocks.values()) - self.delay if len(clocks) >= self.partitions else released
        self._release(step, clocks, released, max(released, ready), oldest, emit)

    def finish(self, emit: Callable[[DataFrame, int], None]) -> None:
        """Release all that still waits, once the input has ended."""
        before = self.clocks.latest().collect()
        if before and before[0].step % 2 == 0:
            clocks = {r.partition: r.clock for r in before}
            self._release(before[0].step + 1, clocks, before[0].released, max(clocks.values()) + 1, None, emit)

    def _release(self, step: int, clocks: dict[int, int], done: int, until: int, oldest: int | None,
                 emit: Callable[[DataFrame, int], None]) -> None:
        late = oldest is not None and oldest < done
        if until > done or late:
            low = (min(done, oldest) if late else done) - self.delay
            near = self.spark.read.parquet(self.waiting).where(
                (F.col("batch") <= step) & (F.col("hour") >= low) & (F.col("hour") <= until + self.delay)
            )
            if done > BEGINNING:
                gone = self.spark.read.parquet(self.out).where((F.col("batch") < step) & (F.col("hour") >= low))
                near = near.join(gone.select("transaction_id"), "transaction_id", "left_anti")
            due = (F.col("hour") < until) & ((F.col("hour") >= done) | (F.col("batch") == step))
            target = f"{self.out}/batch={step}"
            _first_copies(near).where(due).drop("batch").write.mode("overwrite").parquet(target)
            emit(self.spark.read.parquet(target), step)
        # Written last: a step that fails before this is done again from the same state.
        rows = [(p, clock, until, step) for p, clock in clocks.items()]
        self.clocks.write(step, self.spark.createDataFrame(rows, self.clocks.schema).coalesce(1))


def in_time_order(records: DataFrame, emit: Callable[[DataFrame, int], None], base: str, partitions: int,
                  delay_hours: int = 1, finish: bool = True, trigger: dict | None = None) -> None:
    """Run ``emit(payments, step)`` for the payments of topic stream ``records``, hour after hour.

    ``payments`` holds the valid payments of whole hours, each transaction
    once.  When the stream ends, ``finish`` hands on what still waits; leave
    it out if a later run with the same ``base`` brings more.
    """
    release = HourlyRelease(records.sparkSession, f"{base}/order", partitions, delay_hours)
    # Even steps are micro-batches; the odd one after the last of a run is its end.
    foreach_batch(records, lambda batch, batch_id: release.add(batch, 2 * batch_id, emit), f"{base}/checkpoint", trigger)
    if finish:
        release.finish(emit)
