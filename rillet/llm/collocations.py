"""Collocations: phrases whose words stand together more often than by chance.

Texts are parsed without prefixes: the words themselves decide where a chunk
ends, so repeated passages give equal chunks whatever surrounds them.  A chunk
runs on for the first words of the next one; its phrases are counted once per
distinct chunk, times how often that occurs, and those that begin in the
shared words belong to the next chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.arrow import arrow_schema
from rillet.llm.frames import python_ready, written
from rillet.llm.words import mix, slices, text_bytes, word_hashes

LONGEST_PHRASE = 5
#: Words that two chunks share, so that every phrase lies whole in the chunk in which it begins.
SHARED = LONGEST_PHRASE - 1
#: Words from one chunk end to the next, on average.
CHUNK_WORDS = 32
#: Bits of the filter of frequent words and pairs: 8 MB, whatever the size of the corpus.
FILTER_BITS = 1 << 26
#: Bytes of chunks that a task takes at once.
GATHERED_BYTES = 4 << 20

_random = np.random.default_rng(12)
_FACTORS = _random.integers(1, 1 << 63, LONGEST_PHRASE, dtype=np.uint64) | np.uint64(1)
_BREAK, _SPACE = ord("\n"), ord(" ")
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[ord("A") : ord("Z") + 1] += 32
_PLAIN[ord("\t")] = _SPACE
_PLAIN[[*b".,;:!?\n\x0b\x0c\r"]] = _BREAK


def word_places(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each byte, whether it belongs to a word, and whether it comes right after such a byte of its row."""
    inside = (data != _SPACE) & (data != _BREAK)
    after = np.append(False, inside[:-1])
    after[offsets[:-1][offsets[:-1] < len(data)]] = False
    return inside, after


def chunks_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """The chunks of texts: each one's row, its words joined by spaces, and how many of them come before the next chunk."""
    data = _PLAIN[data]
    hashes, at = word_hashes(data, offsets)
    n = len(hashes)
    if not n:
        return np.zeros(0, np.int64), [], np.zeros(0, np.int32)
    inside, after = word_places(data, offsets)
    starts = np.flatnonzero(inside & ~after)
    # One separator is kept after a word: neighbours in a piece have one space between them.
    kept = inside | after
    text, to = data[kept].tobytes(), np.cumsum(kept) - kept
    first = to[starts]
    last = first + np.add.reduceat(inside, starts, dtype=np.int64)

    row, line = np.repeat(np.arange(len(at) - 1), np.diff(at)), np.cumsum(data == _BREAK)[starts]
    opens = np.ones(n + 1, dtype=bool)
    opens[1:-1] = (line[1:] != line[:-1]) | (row[1:] != row[:-1])
    piece_end = np.flatnonzero(opens)[np.cumsum(opens[:-1])]
    window = np.zeros(n, np.uint64)
    for k in range(min(SHARED, n)):
        window[: n - k] += hashes[k:] * _FACTORS[k]
    triggered = (mix(window) % np.uint64(CHUNK_WORDS) == 0) & (np.arange(n) + SHARED <= piece_end)
    begins = np.flatnonzero(opens[:-1] | triggered)
    nexts = np.append(begins[1:], n)
    final = np.minimum(nexts + SHARED, piece_end[begins]) - 1
    chunks = [text[a:b] for a, b in zip(first[begins].tolist(), last[final].tolist())]
    return row[begins], chunks, (nexts - begins).astype(np.int32)


def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Small batches put together."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= GATHERED_BYTES:
            yield pa.concat_batches(held)
            held, size = [], 0
    if held:
        yield pa.concat_batches(held)


class Phrases:
    """The phrases of a batch of chunks, by the word at which they begin."""

    def __init__(self, batch: pa.RecordBatch):
        self.langs = batch.column("lang")
        data, offsets = text_bytes(batch.column("chunk"))
        self.hashes, at = word_hashes(data, offsets)
        counts = np.diff(at)
        self.row = np.repeat(np.arange(len(counts)), counts)
        place = np.arange(len(self.hashes)) - at[self.row]
        self.left = counts[self.row] - place
        self.own = place < batch.column("own").to_numpy()[self.row]
        self.times = batch.column("times").to_numpy()[self.row]
        self.lang = batch.column("lang_hash").to_numpy().view(np.uint64)[self.row]
        inside, after = word_places(data, offsets)
        self.starts = np.flatnonzero(inside & ~after)
        self.ends = np.where(self.left == 1, offsets[self.row + 1], np.append(self.starts[1:], 0) - 1)
        self.text = data.tobytes()

    def keys(self, words: int) -> np.ndarray:
        """A hash of each phrase of so many words, of which so many must be left."""
        keys = self.lang + np.uint64(words)
        for k in range(min(words, len(keys))):
            keys[: len(keys) - k] += self.hashes[k:] * _FACTORS[k]
        return mix(keys)

    def counted(self, words: int, there: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct phrases that begin where ``there`` holds: keys, one place of each, and occurrences."""
        places = np.flatnonzero(there)
        keys = self.keys(words)[places]
        order = np.argsort(keys, kind="stable")
        keys, places = keys[order], places[order]
        firsts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
        times = np.add.reduceat(self.times[places], firsts) if len(keys) else np.zeros(0, np.int64)
        return keys[firsts], places[firsts], times

    def texts(self, words: int, places: np.ndarray) -> pa.Array:
        spans = zip(self.starts[places].tolist(), self.ends[places + words - 1].tolist())
        return pa.array([self.text[a:b] for a, b in spans], pa.string())


def frequent_bits(dictionary: DataFrame, least: int) -> np.ndarray:
    """A filter that holds every word and pair of words with ``least`` occurrences, and few others."""
    schema = arrow_schema("key long, n long")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in gathered(batches):
            phrases = Phrases(batch)
            for words in (1, 2):
                keys, _, times = phrases.counted(words, phrases.own & (phrases.left >= words))
                yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(times)], schema=schema)

    counted = dictionary.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    cell = F.shiftright(F.col("key").bitwiseAND(F.lit(FILTER_BITS - 1)), 6)
    held = (
        counted.where(F.col("n") >= least)
        .groupBy(cell.alias("cell"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(key & 63 as int))")).alias("bits"))
        .toArrow()
    )
    cells = np.zeros(FILTER_BITS // 64, np.int64)
    cells[held["cell"].to_numpy()] = held["bits"].to_numpy()
    return cells.view(np.uint64)


def count_phrases(docs: DataFrame, least: int, text: str = "text", lang: str = "lang") -> tuple[DataFrame, DataFrame]:
    """Phrases of one to five words with ``least`` occurrences in their language, and each language's words.

    Returns ``lang``, ``words``, ``phrase``, ``n`` and ``lang``, ``total``.
    Hashes only keep apart what a task adds up at once and leave out phrases
    with a rare pair of words; counts are of the phrases themselves.
    """
    spark = docs.sparkSession
    python_ready(spark)
    columns = ("lang string, chunk string, own int", "lang string, words int, phrase string, n long")
    chunk_schema, phrase_schema = map(arrow_schema, columns)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for first, last in slices(np.diff(offsets)):
                base = offsets[first]
                rows, chunks, own = chunks_of(data[base : offsets[last]], offsets[first : last + 1] - base)
                langs = batch.column(0).take(pa.array(rows + first))
                yield pa.record_batch([langs, pa.array(chunks, pa.string()), pa.array(own)], schema=chunk_schema)

    plain = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.col(text).alias("text"))
    chunks = plain.mapInArrow(parse, columns[0]).groupBy("lang", "chunk", "own").agg(F.count("*").alias("times"))
    dictionary = written(chunks.withColumn("lang_hash", F.xxhash64("lang")), "chunks")
    frequent = spark.sparkContext.broadcast(frequent_bits(dictionary, least))

    def holds(keys: np.ndarray) -> np.ndarray:
        bit = keys & np.uint64(FILTER_BITS - 1)
        return (frequent.value[bit >> np.uint64(6)] >> (keys & np.uint64(63))) & np.uint64(1) == 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in gathered(batches):
            phrases = Phrases(batch)
            pairs = holds(phrases.keys(2)) & (phrases.left > 1)
            there = phrases.own & holds(phrases.keys(1))
            for words in range(1, LONGEST_PHRASE + 1):
                if words > 1:
                    # A phrase is at most as frequent as any pair of words in it.
                    there[: len(pairs) - words + 2] &= pairs[words - 2 :]
                    there[len(pairs) - words + 2 :] = False
                _, places, times = phrases.counted(words, there)
                langs = phrases.langs.take(pa.array(phrases.row[places]))
                size = pa.array(np.full(len(places), words, np.int32))
                yield pa.record_batch([langs, size, phrases.texts(words, places), pa.array(times)], schema=phrase_schema)

    counted = dictionary.mapInArrow(count, columns[1])
    counted = counted.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    totals = dictionary.groupBy("lang").agg(F.sum(F.col("own") * F.col("times")).alias("total"))
    return written(counted, "phrases"), totals


def collocations(
    docs: DataFrame, least: int = 100, top: int = 2000, text: str = "text", lang: str = "lang"
) -> DataFrame:
    """The ``top`` phrases of each language by how far they exceed chance.

    Returns ``lang``, ``rank`` (from 1), ``phrase`` (two to five words),
    ``a`` (its occurrences, ``least`` or more), ``l`` and ``r`` (those of its
    two parts), ``n`` (all words of the language) and ``score``, 1000 a n /
    (l r) rounded down, for the cut into two parts at which that is lowest
    (the first of equal ones).  A phrase that only occurs inside a longer one
    is left out.  Equal scores are ordered by ``a``, then by the phrase's
    bytes.

    A-Z count as small letters, and phrases do not reach across ``.,;:!?``
    or line breaks.  A null language counts as ``und``; a null text is empty.
    """
    phrases, totals = count_phrases(docs, least, text, lang)
    longer = phrases.where("words > 1")
    split = F.split("phrase", " ")
    # A phrase that only occurs inside a longer one only occurs inside one that has one word more.
    inner = F.array(F.slice(split, 1, F.col("words") - 1), F.slice(split, 2, F.col("words") - 1))
    inside = longer.where("words > 2").select("lang", "n", F.explode(inner).alias("part"))
    inside = inside.select("lang", "n", F.array_join("part", " ").alias("phrase")).distinct()
    candidates = longer.join(inside, ["lang", "phrase", "n"], "left_anti")

    def part(start, size) -> F.Column:
        return F.array_join(F.slice(split, start, size), " ")

    cut = F.col("cut")
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", F.col("n").alias("a"), "cut", part(1, cut).alias("left"), part(cut + 1, F.col("words") - cut).alias("right"))
    for side in ("left", "right"):
        counts = phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(side[0]))
        cuts = cuts.join(counts, ["lang", side])
    wide = {c: f"cast({c} as decimal(19, 0))" for c in ("a", "total", "l", "r")}
    score = F.expr(f"(1000 * ({wide['a']} * {wide['total']})) div ({wide['l']} * {wide['r']})")
    scored = cuts.join(totals, "lang").withColumn("score", score)
    lowest = scored.groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(F.min(F.struct("score", "cut", "l", "r")).alias("at"))
    found = lowest.select("lang", "phrase", "a", "at.l", "at.r", "n", "at.score")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each share of a language first, so that no task ranks all of a large one.
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = found.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return ranked.where(F.col("rank") <= top).select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
