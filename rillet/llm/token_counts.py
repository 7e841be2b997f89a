"""Token counts of texts under a unigram vocabulary, by a trie-shared dynamic programme.

Distinct words go into a trie.  Each node keeps the best score with which
the vocabulary's pieces can spell the characters from the root to it, and
how many pieces that takes, so a prefix that many words share is scored
once; a word's token count is read off its last node.  The trie is built
one depth after the other, with all nodes of a depth scored together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.frames import fresh, python_ready
from rillet.llm.words import mix, slices

WORD_START = "▁"
LONG_WORD = 256
BATCH_BYTES = 4 << 20
FILTER_BITS = 20
BASE = np.uint64(0x9E3779B97F4A7C15)


def ranked_scores(model_file: str) -> dict[str, float]:
    """Log-probabilities for the pieces of a sentencepiece file, by Zipf's law of their rank.

    Pieces are ranked as the file ranks them; control, unknown and byte
    pieces are left out.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    usual = [
        i for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    ]
    usual.sort(key=lambda i: (-model.get_score(i), i))
    total = math.log(sum(1 / r for r in range(1, len(usual) + 1)))
    return {model.id_to_piece(i): -math.log(r) - total for r, i in enumerate(usual, start=1)}


class Pieces:
    """The scores of a vocabulary's pieces, found by hashes of character runs.

    A character that no piece spells counts one token per UTF-8 byte, at a
    score below every piece's.
    """

    def __init__(self, scores: Mapping[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.byte_score = min(scores.values(), default=0.0) - 10.0
        runs = CharacterRuns("".join(scores))
        ends = np.cumsum([len(piece) for piece in scores], dtype=np.int64)
        hashes = runs.hashes(np.append(0, ends[:-1]), ends) if len(ends) else np.zeros(0, np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.values = hashes[order], np.array(list(scores.values()), dtype=np.float64)[order]
        self.likely = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.likely[hashes >> np.uint64(64 - FILTER_BITS)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are those of pieces, and the scores of these."""
        rows = np.flatnonzero(self.likely[hashes >> np.uint64(64 - FILTER_BITS)])
        at = np.minimum(np.searchsorted(self.hashes, hashes[rows]), len(self.hashes) - 1)
        same = self.hashes[at] == hashes[rows]
        return rows[same], self.values[at[same]]

    def count_alone(self, word: str) -> int:
        """Tokens of one word, by the same programme without a trie."""
        best, tokens = [0.0], [0]
        for end, char in enumerate(word, start=1):
            width = len(char.encode())
            top, count = best[-1] + width * self.byte_score, tokens[-1] + width
            for start in range(end - 1, max(-1, end - 1 - self.longest), -1):
                score = self.scores.get(word[start:end])
                if score is not None and best[start] + score >= top:
                    top, count = best[start] + score, tokens[start] + 1
            best.append(top)
            tokens.append(count)
        return tokens[-1]


class CharacterRuns:
    """Hashes of any runs of a text's characters, each from two prefix sums."""

    def __init__(self, text: str):
        self.codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
        powers = np.multiply.accumulate(np.full(len(self.codes), BASE, dtype=np.uint64))
        self.sums = np.append(np.uint64(0), np.cumsum(mix(self.codes + np.uint64(1)) * powers, dtype=np.uint64))
        self.scale = np.multiply.accumulate(np.full(len(self.codes), pow(int(BASE), -1, 1 << 64), dtype=np.uint64))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.scale[starts]


def word_tokens(words: pa.Array, pieces: Pieces) -> np.ndarray:
    """Tokens of the best spelling of each word; of equal ones, the longest last piece counts.

    No word may be empty.  Words beyond ``LONG_WORD`` characters share few
    prefixes and would make the trie deep: each is spelt on its own.
    """
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    out = np.zeros(len(words), dtype=np.int64)
    for row in np.flatnonzero(lengths > LONG_WORD).tolist():
        out[row] = pieces.count_alone(words[row].as_py())
    order = pc.sort_indices(words).to_numpy()
    order = order[lengths[order] <= LONG_WORD]
    lengths = lengths[order].astype(np.int64)
    runs = CharacterRuns("".join(words.take(pa.array(order)).to_pylist()))
    begins = np.cumsum(lengths) - lengths
    widths = 1 + sum((runs.codes >= least).astype(np.int64) for least in (0x80, 0x800, 0x10000))

    best, tokens = np.zeros(len(runs.codes) + 1), np.zeros(len(runs.codes) + 1, dtype=np.int64)
    # The node of each word at the last depths; node 0 is the root.
    path = np.zeros((pieces.longest + 1, len(order)), dtype=np.int32)
    live, depth, nodes = np.arange(len(order)), 0, 1
    while len(live):
        above, code = path[depth % len(path), live], runs.codes[begins[live] + depth]
        # Words are sorted, so those that share a prefix stand together.
        new = np.ones(len(live), dtype=bool)
        new[1:] = (above[1:] != above[:-1]) | (code[1:] != code[:-1])
        first, above = live[new], above[new]
        depth += 1
        ends = begins[first] + depth
        top = best[above] + widths[ends - 1] * pieces.byte_score
        count = tokens[above] + widths[ends - 1]
        for size in range(1, min(depth, pieces.longest) + 1):
            rows, scores = pieces.find(runs.hashes(ends - size, ends))
            before = path[(depth - size) % len(path), first[rows]]
            scores = best[before] + scores
            better = scores >= top[rows]
            top[rows[better]], count[rows[better]] = scores[better], tokens[before[better]] + 1
        best[nodes : nodes + len(first)], tokens[nodes : nodes + len(first)] = top, count
        path[depth % len(path), live] = own = nodes + np.cumsum(new) - 1
        nodes += len(first)
        done = lengths[live] == depth
        out[order[live[done]]] = tokens[own[done]]
        live = live[~done]
    return out


def count_tokens(
    docs: DataFrame, scores: Mapping[str, float], text: str = "text"
) -> DataFrame:
    """Add ``n_words`` and ``n_tokens`` of each whole text.

    Words are the runs between spaces and U+0009 to U+000D, each with a mark
    for its start, as sentencepiece vocabularies write it.  A null text, an
    empty one and one of white space have 0 of both.  Repeated rows are each
    counted; columns of the two names are replaced.  Counting needs no
    shuffle: every task scores the distinct words of its own texts.
    """
    spark = docs.sparkSession
    python_ready(spark)
    shared = spark.sparkContext.broadcast(dict(scores))
    counts = fresh("counts")

    @F.arrow_udf("struct<n_words: bigint, n_tokens: bigint>")
    def counted(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = Pieces(shared.value)
        for column in columns:
            yield column_counts(column, pieces)

    return (
        docs.withColumn(counts, counted(text))
        .withColumn("n_words", F.col(counts)["n_words"])
        .withColumn("n_tokens", F.col(counts)["n_tokens"])
        .drop(counts)
    )


def column_counts(column: pa.Array, pieces: Pieces) -> pa.Array:
    """Words and tokens of each text of a column."""
    column = column.fill_null("").cast(pa.large_string())
    words, tokens = [], []
    for first, last in slices(pc.binary_length(column).to_numpy(zero_copy_only=False), BATCH_BYTES):
        lists = pc.ascii_split_whitespace(column.slice(first, last - first))
        found = lists.flatten().dictionary_encode()
        # White space at either end of a text leaves an empty word there.
        real = pc.not_equal(found.dictionary, "").to_numpy(zero_copy_only=False).astype(np.int64)
        start, nothing = (pa.scalar(x, pa.large_string()) for x in (WORD_START, ""))
        marked = pc.binary_join_element_wise(start, found.dictionary, nothing)
        codes = found.indices.to_numpy(zero_copy_only=False)
        bounds = np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False)))
        for per_word, out in ((real, words), (real * word_tokens(marked, pieces), tokens)):
            out.append(np.diff(np.append(0, np.cumsum(per_word[codes]))[bounds]))
    empty = [np.zeros(0, np.int64)]
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate(x or empty)) for x in (words, tokens)], ["n_words", "n_tokens"]
    )
