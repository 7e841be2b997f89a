"""Language identification: averaged hashed subword embeddings and a linear softmax.

A text is the average of the embeddings of its subwords (byte n-grams of
lower-cased words, hashed to buckets), and one linear layer scores the
languages.  The model is trained by stochastic gradient descent in numpy on
a bounded sample of labelled rows.  Embedding and layer are both linear, so
they fold into one table of scores per bucket, and a text costs one lookup
per subword.

Scores only tell known languages from each other.  Whether a text is in its
best language at all shows in its subwords: they are as frequent as in the
texts that the language was learned from, or they are not.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.frames import fresh, python_ready
from rillet.llm.words import slices, text_bytes

ORDERS = (1, 2, 3, 4)
BUCKETS = 1 << 16
SLICE_BYTES = 1 << 19
DIMENSIONS = 16
ROWS_PER_LANGUAGE = 600
#: Of labelled texts, the share that rejection may cost.
REJECTED_SHARE = 0.002
#: Share of its subwords that a language is taken to draw evenly from all buckets.
UNSEEN = 0.05

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[ord("A") : ord("Z") + 1] += 32
# Whatever is no letter parts words.
_FOLD[: ord("A")] = _FOLD[ord("Z") + 1 : ord("a")] = _FOLD[ord("z") + 1 : 128] = 32


def subwords(data: np.ndarray, order: int) -> np.ndarray:
    """The bucket of the n-gram that starts at each byte."""
    folded = _FOLD[data]
    hashed = np.full(max(0, len(data) - order + 1), order, dtype=np.uint32)
    for k in range(order):
        hashed = (hashed ^ folded[k : len(data) - order + 1 + k]) * np.uint32(0x01000193)
    return (hashed ^ (hashed >> np.uint32(15))) % np.uint32(BUCKETS)


def subword_counts(text: str) -> tuple[np.ndarray, np.ndarray, int]:
    """Buckets of a text's subwords, their shares of all its subwords, and how many those are."""
    data = np.frombuffer(text.encode(), np.uint8)
    total = np.zeros(BUCKETS)
    for order in ORDERS:
        total += np.bincount(subwords(data, order), minlength=BUCKETS)
    used = np.flatnonzero(total)
    return used.astype(np.int32), (total[used] / max(1.0, total.sum())).astype(np.float32), int(total.sum())


def windows(offsets: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts in parts of bounded size: first row, end row, and where each row's part begins, stops, and its text ends.

    Short texts are taken together, a long one in several parts.
    """
    for first, last in slices(np.diff(offsets), SLICE_BYTES):
        begin, end = offsets[first:last], offsets[first + 1 : last + 1]
        if end[-1] - begin[0] <= SLICE_BYTES:
            yield first, last, begin, end, end
            continue
        for start in range(int(begin[0]), int(end[0]), SLICE_BYTES):
            yield first, last, np.array([start]), np.minimum(start + SLICE_BYTES, end), end


def subword_sums(data: np.ndarray, offsets: np.ndarray, values, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For each text, the sum of ``values(rows, buckets)`` (``width`` columns) over its subwords, and their number."""
    total, count = np.zeros((len(offsets) - 1, width)), np.zeros(len(offsets) - 1)
    for first, last, begin, stop, end in windows(offsets):
        base = int(begin[0])
        part = data[base : min(int(end[-1]), int(stop[-1]) + max(ORDERS) - 1)]
        owner = np.repeat(np.arange(first, last), end - begin) if last - first > 1 else np.full(len(part), first)
        for order in ORDERS:
            held = np.maximum(0, np.minimum(stop, end - order + 1) - begin)
            some = np.flatnonzero(held)
            if len(some):
                buckets = subwords(part, order)
                found = values(owner[: len(buckets)], buckets)
                # Each text is summed on its own, so equal texts get equal scores; what lies between is passed over.
                spans = np.stack([begin[some] - base, begin[some] - base + held[some]], axis=1).ravel()
                if spans[-1] == len(found):
                    spans = spans[:-1]
                total[first + some] += np.add.reduceat(found, spans, axis=0, dtype=np.float64)[::2]
            count[first:last] += held
    return total, count


@dataclass(frozen=True)
class Familiarity:
    """How common subwords are in each language, and how common those of a text in it must be.

    ``table[bucket]`` holds the logarithms of the bucket's share of each
    language.  Their mean over a text of the language is about ``mean``; it
    varies by ``noise`` over the root of the number of subwords, and by
    ``spread`` from text to text.  ``least`` is in units of both together.
    """

    table: np.ndarray
    mean: np.ndarray
    noise: np.ndarray
    spread: np.ndarray
    least: np.ndarray

    def deviation(self, found: np.ndarray, count: np.ndarray, language: np.ndarray) -> np.ndarray:
        width = np.sqrt(self.noise[language] ** 2 / np.maximum(1, count) + self.spread[language] ** 2)
        return (found - self.mean[language]) / width


@dataclass(frozen=True)
class LanguageModel:
    """``table[bucket]`` holds the bucket's score for each of ``languages``."""

    languages: tuple[str, ...]
    table: np.ndarray
    bias: np.ndarray
    sharpness: float
    familiarity: Familiarity | None

    def judge(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The best language of each text, its calibrated probability, and whether the text looks like it."""
        data, offsets = text_bytes(column)
        total, count = subword_sums(data, offsets, lambda _, buckets: self.table[buckets], len(self.languages))
        scores = softmax((total / np.maximum(1, count)[:, None] + self.bias) * self.sharpness)
        best, known = scores.argmax(axis=1), self.familiarity
        found, _ = subword_sums(data, offsets, lambda rows, buckets: known.table[buckets, best[rows]][:, None], 1)
        deviation = known.deviation(found[:, 0] / np.maximum(1, count), count, best)
        return best, scores.max(axis=1), deviation >= known.least[best]


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def learn_familiarity(features: list, truth: np.ndarray, languages: int, train: np.ndarray, held: np.ndarray) -> Familiarity:
    """Count the subwords of the ``train`` texts and set the limits by the ``held`` ones.

    To a language, texts of the others show what an unknown one looks like:
    the limit lies below its own texts, and above theirs where it can.
    """
    shares = np.zeros((BUCKETS, languages))
    for i in train:
        shares[features[i][0], truth[i]] += features[i][1]
    shares = shares / np.maximum(1e-12, shares.sum(axis=0))
    logs = np.log((1 - UNSEEN) * shares + UNSEEN / BUCKETS)
    found = np.array([features[i][1] @ logs[features[i][0]] for i in held])
    counts = np.array([features[i][2] for i in held])
    mean, noise, spread, least = (np.zeros(languages) for _ in range(4))
    for k in range(languages):
        own = truth[held] == k
        drawn = shares[:, k] @ logs[:, k]
        noise[k] = np.sqrt(max(1e-6, shares[:, k] @ logs[:, k] ** 2 - drawn**2))
        mean[k] = np.median(found[own, k]) if own.any() else drawn
        spread[k] = max(0.05, 1.5 * np.median(np.abs(found[own, k] - mean[k]))) if own.any() else 1.0
    known = Familiarity(logs.astype(np.float32), mean, noise, spread, least)
    for k in range(languages):
        deviation = known.deviation(found[:, k], counts, np.full(len(held), k))
        own, others = deviation[truth[held] == k], deviation[truth[held] != k]
        lowest = np.quantile(own, REJECTED_SHARE) if len(own) else 0.0
        # The fewer texts there are to judge by, the more room is left below them.
        least[k] = lowest - 1 - 20 / np.sqrt(len(own) + 1)
        if len(own) and len(others):
            least[k] = max(least[k], (lowest + min(lowest, np.quantile(others, 0.99))) / 2)
    return known


def fit(
    rows: Sequence[tuple[str, Sequence[int], Sequence[float], int]], seed: int = 0, passes: int = 12
) -> LanguageModel:
    """Train on rows of language, buckets, shares and number of subwords; a fifth of them calibrates the scores.

    Without rows the model has no languages, and every text is ``und`` to it.
    """
    languages = tuple(sorted({r[0] for r in rows}))
    if not languages:
        return LanguageModel((), np.zeros((BUCKETS, 0), np.float32), np.zeros(0), 1.0, None)
    random = np.random.default_rng(seed)
    order = random.permutation(len(rows))
    held = order[: len(rows) // 5]
    train = order[len(rows) // 5 :]
    features = [(np.asarray(b, np.int64), np.asarray(s, np.float64), n) for _, b, s, n in rows]
    truth = np.array([languages.index(r[0]) for r in rows])
    embedding = random.normal(0, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS))
    layer, bias = np.zeros((DIMENSIONS, len(languages))), np.zeros(len(languages))
    steps, step = passes * max(1, len(train)), 0
    for _ in range(passes):
        for i in random.permutation(train):
            buckets, shares, _ = features[i]
            rate = 0.5 * (1 - step / steps)
            mean = shares @ embedding[buckets]
            error = -softmax((mean @ layer + bias)[None])[0]
            error[truth[i]] += 1
            back = layer @ error
            # Steps are normalised, so one text moves its own scores by a bounded amount.
            reach = rate / (1 + (layer * layer).sum()) / (shares * shares).sum()
            layer += rate * np.outer(mean, error) / (0.01 + mean @ mean)
            bias += 0.1 * rate * error
            embedding[buckets] += (reach * shares)[:, None] * back
            step += 1
    table = (embedding @ layer).astype(np.float32)
    raw = np.array([features[i][1] @ table[features[i][0]] + bias for i in (held if len(held) else train)])
    known = truth[held if len(held) else train]
    sharpness = min(
        np.geomspace(0.05, 20, 60),
        key=lambda t: -np.log(np.maximum(1e-12, softmax(raw * t)[np.arange(len(known)), known])).mean(),
    )
    known = learn_familiarity(features, truth, len(languages), train, held if len(held) else train)
    return LanguageModel(languages, table, bias, float(sharpness), known)


def train_language_model(
    docs: DataFrame,
    usable: Column | None = None,
    rows_per_language: int = ROWS_PER_LANGUAGE,
    text: str = "text",
    lang: str = "lang",
    key: str = "doc_id",
) -> LanguageModel:
    """Fit on at most ``rows_per_language`` whole texts of each label, chosen by hash of ``key``.

    ``usable`` restricts the rows to learn from.  Rows with a null text or
    label are passed over.  Texts become subword shares in the tasks; the
    driver gets those shares of the bounded sample alone.
    """
    spark = docs.sparkSession
    python_ready(spark)
    rank, draw, last = fresh("rank"), fresh("draw"), fresh("last")
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    if usable is not None:
        labelled = labelled.where(usable)
    labelled = labelled.select(
        F.col(key).alias("key"), F.col(lang).alias("lang"), F.col(text).alias("text"),
        F.xxhash64(F.lit("language sample"), F.col(key)).alias(draw),
    )
    # The last hash value that is in, per language; texts are read again for the sample alone.
    first_rows = Window.partitionBy("lang").orderBy(draw)
    ranked = labelled.select("lang", draw, F.row_number().over(first_rows).alias(rank))
    lasts = ranked.where(F.col(rank) <= rows_per_language).groupBy("lang").agg(F.max(draw).alias(last))
    sample = (
        labelled.join(F.broadcast(lasts), "lang").where(F.col(draw) <= F.col(last)).dropDuplicates(["key"])
    )

    @F.arrow_udf("struct<buckets: array<int>, shares: array<float>, subwords: bigint>")
    def counted(texts: pa.Array) -> pa.Array:
        found = [subword_counts(t) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array(c, t) for c, t in zip(list(zip(*found)) or [()] * 3, (pa.list_(pa.int32()), pa.list_(pa.float32()), pa.int64()))],
            ["buckets", "shares", "subwords"],
        )

    rows = sample.select("lang", counted("text").alias("f")).select("lang", "f.*").toArrow()
    lists = ([x.values.to_numpy() for x in rows[c]] for c in ("buckets", "shares"))
    columns = [rows["lang"].to_pylist(), *lists, rows["subwords"].to_pylist()]
    return fit(sorted(zip(*columns), key=lambda r: (r[0], len(r[1]), r[1].sum(), r[2].max())))


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``accepted`` for each whole text.

    A text that is null or has no letter is ``und`` with score 0 and is not
    accepted.  Of the others, those are not accepted whose subwords are too
    rare in the language that fits best.  A model without languages finds
    every text ``und``.  Equal texts get equal results; columns of the three
    names are replaced.
    """
    if not model.languages:
        unknown = {"lang_pred": F.lit("und"), "score": F.lit(0.0), "accepted": F.lit(False)}
        return docs.withColumns(unknown)
    spark = docs.sparkSession
    python_ready(spark)
    shared = spark.sparkContext.broadcast(model)
    guess = fresh("guess")

    @F.arrow_udf("struct<lang_pred: string, score: double, accepted: boolean>")
    def guessed(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            best, scores, accepted = shared.value.judge(column)
            names = pa.array([shared.value.languages[i] for i in best], pa.string())
            yield pa.StructArray.from_arrays(
                [names, pa.array(scores), pa.array(accepted)], ["lang_pred", "score", "accepted"]
            )

    lettered = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return (
        docs.withColumn(guess, guessed(text))
        .withColumn("lang_pred", F.when(lettered, F.col(guess)["lang_pred"]).otherwise("und"))
        .withColumn("score", F.when(lettered, F.col(guess)["score"]).otherwise(0.0))
        .withColumn("accepted", lettered & F.col(guess)["accepted"])
        .drop(guess)
    )
