"""User-written Python functions run by Spark.

* :func:`fold_per_key` folds rows per key with an associative, commutative
  Python combine function.  A partial fold runs inside every task, so few
  partial rows per key and task cross the shuffle; a final fold merges the
  partials in order of their keys.  A hot key therefore reaches its final
  fold as a few rows per task, never as all of its records.
* :data:`merchant_key_udf` is an Arrow-batched Python UDF of declared type.
* :class:`SplitTokens` is a Python table function yielding one typed row
  per token of a line.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf, udtf
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from rillet.functions.names import merchant_key
from rillet.session import ship_library

# Keys that a partial fold keeps before it hands them on.
MOST_KEYS = 100_000


def payment_fold(a: tuple, b: tuple) -> tuple:
    """Combine two partial (count, largest amount, earliest time) values."""
    return (a[0] + b[0], max(a[1], b[1]), min(a[2], b[2]))


def _fold(batches: Iterator[pa.RecordBatch], keys: list[str], fn: Callable, ordered: bool) -> Iterator[pa.RecordBatch]:
    """Fold rows per key in a dictionary that never grows beyond ``MOST_KEYS``
    and a batch.  Of rows ordered by key, each key leaves once, when complete."""
    folded: dict[tuple, tuple] = {}
    schema = None

    def rows(done: dict[tuple, tuple]) -> pa.RecordBatch:
        columns = dict(zip([*keys, *(c for c in schema.names if c not in keys)], zip(*(k + v for k, v in done.items()))))
        return pa.record_batch([pa.array(columns[f.name], f.type) for f in schema], schema=schema)

    for batch in batches:
        if not batch.num_rows:
            continue
        schema = batch.schema
        columns = {name: batch.column(name).to_pylist() for name in schema.names}
        key_rows = zip(*(columns[k] for k in keys))
        for key, value in zip(key_rows, zip(*(columns[c] for c in schema.names if c not in keys))):
            folded[key] = fn(folded[key], value) if key in folded else value
        last = {key: folded.pop(key)} if ordered else {}
        if folded and (ordered or len(folded) > MOST_KEYS):
            yield rows(folded)
            folded = {}
        folded |= last
    if folded:
        yield rows(folded)


def fold_per_key(df: DataFrame, keys: list[str], fn: Callable[[tuple, tuple], tuple]) -> DataFrame:
    """Fold the non-key columns of ``df`` per key with ``fn``.

    The result has the schema of ``df``: one row per key.
    """
    ship_library(df.sparkSession)
    partial = df.mapInArrow(lambda batches: _fold(batches, keys, fn, ordered=False), df.schema)
    placed = partial.repartition(*keys).sortWithinPartitions(*keys)
    return placed.mapInArrow(lambda batches: _fold(batches, keys, fn, ordered=True), df.schema)


@pandas_udf(StringType())
def merchant_key_udf(raw: pd.Series) -> pd.Series:
    """Merchant matching key: NFC, trimmed, inner spaces collapsed, case-folded."""
    return raw.map(merchant_key)


@udtf(returnType=StructType([StructField("pos", IntegerType()), StructField("word", StringType())]))
class SplitTokens:
    """Yields (pos, word) for each white-space separated token of a line."""

    def eval(self, line: str | None):
        if line is None:
            return
        for pos, word in enumerate(line.split()):
            yield pos, word
