"""Small DataFrame helpers that the operators share."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.session import checkpoint_base, scratch_path, ship_library

ROWS_PER_TASK = 200_000
BATCH_ROWS = 2500


def cut(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    A lost executor costs only its running tasks: everything computed so far
    is read back from the shared folder.
    """
    checkpoint_base(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as compressed Parquet to a new shared folder and read back.

    For results whose columns are later read separately, or that are large.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def python_ready(spark: SparkSession) -> None:
    """Make the library importable for the Python code of tasks, and let it
    take texts in batches of at most ``BATCH_ROWS``, as texts can be long."""
    ship_library(spark)
    rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(rows)) <= BATCH_ROWS:
        spark.conf.set(rows, str(BATCH_ROWS))


def fresh(name: str) -> str:
    """A column name that no input column has."""
    return f"{name}_{uuid.uuid4().hex[:8]}"


def numbered(
    df: DataFrame, name: str, group: str, order: Sequence[Column], rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Number the rows of each group without gaps from 0 in column ``name``.

    A group may hold any share of the rows: it is cut into blocks by a hash
    of ``order``, each block is numbered in its own task, and the blocks'
    counts give every block its first number.  The numbers depend only on
    the rows' values (rows equal in ``order`` are interchangeable).
    """
    block, first, key = fresh("block"), fresh("first"), fresh("key")
    blocks = 1 + df.count() // rows_per_task
    df = df.withColumn(block, F.pmod(F.xxhash64(*order), F.lit(blocks)))
    counts = df.groupBy(F.col(group).alias(key), block).count()
    before = Window.partitionBy(key).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select(
        key, F.col(block).alias(f"{block}_"), F.coalesce(F.sum("count").over(before), F.lit(0)).alias(first)
    )
    within = Window.partitionBy(group, block).orderBy(*order)
    return (
        df.withColumn(name, F.row_number().over(within) - 1)
        .join(firsts, F.col(group).eqNullSafe(F.col(key)) & (F.col(block) == F.col(f"{block}_")))
        .withColumn(name, F.col(name) + F.col(first))
        .drop(block, key, f"{block}_", first)
    )
