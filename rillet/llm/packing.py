"""Pack token ids into fixed-length sequences: concatenate and cut.

Two passes.  The first encodes every text once and writes its ids with the
running token total of its partition.  The partitions' totals, summed up,
place every document on one long line of tokens; the second pass cuts that
line every ``length`` tokens, and a document that crosses a cut becomes
several pieces.  Only the last sequence can be short.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.arrow import arrow_schema, as_batch
from rillet.llm.encoding import TextEncoder
from rillet.llm.frames import python_ready, written

PIECES_PER_BATCH = 4096


def read_whole(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    length: int = 2048,
    end_id: int | None = 1,
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Cut the token ids of all documents into sequences of ``length`` ids.

    ``tokenizer`` is the path of a byte-level BPE file on the machine that
    starts the job.  Each document is its text's ids and then ``end_id`` (if
    given), so an empty or null text is ``end_id`` alone.  Returns one row
    per piece: the document's key, ``start`` (ids of the document before the
    piece), ``length``, ``ids`` (little-endian 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (the piece's place in its sequence).
    Pieces fill every sequence from 0 without gaps; all sequences but the
    last are full.  Repeated rows are packed as often as they occur, other
    columns are left out, and an empty table gives no pieces.
    """
    spark = docs.sparkSession
    python_ready(spark)
    vocabulary = spark.sparkContext.broadcast(read_whole(tokenizer))
    ending = b"" if end_id is None else int(end_id).to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, total = TextEncoder.read(vocabulary.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            rows: list[tuple] = []
            for doc, ids in zip(batch.column(0).to_pylist(), encoder.column(batch.column(1))):
                rows.append((doc, part, total, len(ids + ending) // 4, ids + ending))
                total += rows[-1][3]
                if len(rows) == PIECES_PER_BATCH:
                    yield as_batch(rows, encoded)
                    rows = []
            yield as_batch(rows, encoded)

    key_type = docs.schema[key].dataType.simpleString()
    encoded_columns = f"{key} {key_type}, part int, before long, doc_tokens long, ids binary"
    encoded = arrow_schema(encoded_columns)
    tokens = written(docs.select(key, text).mapInArrow(encode, encoded_columns), "encoded_documents")
    # One row per partition of the first pass.
    totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = totals.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("first"))
    placed = tokens.join(F.broadcast(firsts), "part").select(
        key, (F.col("first") + F.col("before")).alias("at"), "doc_tokens", "ids"
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for doc, at, size, ids in zip(*(c.to_pylist() for c in batch.columns)):
                start = 0
                while start < size:
                    sequence, offset = divmod(at + start, length)
                    end = min(size, start + length - offset)
                    rows.append((doc, start, end - start, ids[4 * start : 4 * end], size, sequence, offset))
                    start = end
                if len(rows) >= PIECES_PER_BATCH:
                    yield as_batch(rows, pieces)
                    rows = []
            yield as_batch(rows, pieces)

    piece_columns = (
        f"{key} {key_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )
    pieces = arrow_schema(piece_columns)
    return placed.mapInArrow(cut, piece_columns)
