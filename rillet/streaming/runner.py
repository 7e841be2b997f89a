"""Running bounded streams and keeping state in versioned tables.

By default a stream reads its landing folder to the end (``availableNow``)
and stops; with another ``trigger``, such as ``{"processingTime": "1 minute"}``,
it runs until it is stopped.  A checkpoint folder
records progress, so a stopped query resumes where it left off.

Custom per-record state (running counts in record order, the running
maximum of late-data detection) lives in a :class:`BatchStateTable`: one
Parquet folder per micro-batch id holding the state after that batch.  A
batch reads the newest version below its own id and writes its own id
with overwrite, so a replayed batch rewrites the same result instead of
adding to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_until_done(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start ``writer`` and wait for its end, however long that takes."""
    query = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def foreach_batch(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Run ``fn(batch, batch_id)`` for every micro-batch until the stream ends."""
    return run_until_done(stream.writeStream.foreachBatch(fn), checkpoint, trigger)


class BatchStateTable:
    """State versions keyed by micro-batch id under ``path``."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _versions(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(f"{self.schema}, batch BIGINT").parquet(self.path)
        except AnalysisException:
            return None

    def before(self, batch_id: int) -> DataFrame:
        """State after the newest batch below ``batch_id`` (empty if none)."""
        versions = self._versions()
        empty = self.spark.createDataFrame([], self.schema)
        if versions is None:
            return empty
        latest = versions.where(F.col("batch") < batch_id).agg(F.max("batch")).first()[0]
        if latest is None:
            return empty
        return versions.where(F.col("batch") == latest).drop("batch")

    def everything(self) -> DataFrame:
        """The rows of all batches, for tables to which each batch adds its own."""
        versions = self._versions()
        return self.spark.createDataFrame([], self.schema) if versions is None else versions.drop("batch")

    def latest(self) -> DataFrame:
        """State after the newest batch written so far."""
        return self.before(2**62)

    def write(self, batch_id: int, state: DataFrame) -> None:
        state.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")


class BatchPartitionedTable:
    """A catalog table that streams append to idempotently.

    The table is partitioned by the caller's columns plus ``writer`` and
    ``batch_id``.  Each micro-batch overwrites only its own
    ``(writer, batch_id)`` partitions (dynamic partition overwrite), so a
    replayed batch replaces its earlier attempt, rows of other writers and
    of batch inserts stay untouched, and a restart adds nothing twice.
    Readers use :meth:`read`, which hides the two bookkeeping columns.
    """

    def __init__(self, spark: SparkSession, name: str, location: str, columns: str,
                 partition_by: list[str] | None = None):
        self.spark = spark
        self.name = name
        self.partition_by = partition_by or []
        parts = ["writer", "batch_id"] + self.partition_by
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}, writer STRING, batch_id BIGINT) "
            f"USING parquet PARTITIONED BY ({', '.join(parts)}) LOCATION '{location}'"
        )

    def write(self, df: DataFrame, writer: str, batch_id: int) -> None:
        """Replace the rows of ``(writer, batch_id)`` with ``df``.

        The insert runs in dynamic partition overwrite mode with ``writer``
        fixed and ``batch_id`` taken from the rows: only the partitions of
        this batch are replaced, and each write stages its files in a
        folder of its own, so concurrent writers never share temporary
        files.
        """
        session = df.sparkSession
        key = "spark.sql.sources.partitionOverwriteMode"
        previous = session.conf.get(key, None)
        data_cols = [c for c in self.spark.table(self.name).columns
                     if c not in ("writer", "batch_id") and c not in self.partition_by]
        spec = ", ".join([f"writer = '{writer}'", "batch_id"] + self.partition_by)
        rows = df.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
        session.conf.set(key, "dynamic")
        try:
            session.sql(
                f"INSERT OVERWRITE TABLE {self.name} PARTITION ({spec}) "
                f"SELECT {', '.join(data_cols + ['batch_id'] + self.partition_by)} FROM {{rows}}",
                rows=rows,
            )
        finally:
            if previous is None:
                session.conf.unset(key)
            else:
                session.conf.set(key, previous)

    def read(self) -> DataFrame:
        return self.spark.table(self.name).drop("writer", "batch_id")
