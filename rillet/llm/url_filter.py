"""URL filter: names split into words, and the words scored by naive Bayes.

Host names run words together (``cheappills``).  A unigram model of counted
words splits them by their most likely reading (Viterbi), and a multinomial
naive Bayes model scores the words of host and path.  It learns from hosts
that hold a telling word, and so finds the words that keep them company.
House rules come first.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.frames import python_ready, written

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Letters of the longest word that the unigram model knows.
LONGEST_WORD = 20
#: Words are hashed to this many features, which bounds the model at 4 MB.
FEATURES = 1 << 18
#: URLs that each telling word stands for in training.
GIVEN = 20

#: Words of host names that tell an unwanted site: gambling, medicine offers, adult content, junk and advertising.
TELLING_WORDS = (
    "bet", "bets", "betting", "bingo", "casino", "gambling", "jackpot", "lottery", "poker", "roulette", "slots",
    "cialis", "pharma", "pills", "steroids", "viagra",
    "adult", "camgirls", "escort", "escorts", "hentai", "nude", "porn", "sex", "xxx",
    "malware", "phishing", "replica", "scam", "spam", "torrents", "warez",
    "ads", "adserver", "banner", "clickbait", "popunder", "tracker",
)


class Rule(NamedTuple):
    """``verdict`` for ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def host_and_path(url: str) -> tuple[Column, Column]:
    """The host in small letters and the path; both empty without ``://``."""

    def part(group: int) -> Column:
        return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))

    return F.translate(part(1), CAPITALS, SMALL), part(2)


def letter_runs(text: Column) -> Column:
    return F.regexp_extract_all(F.translate(text, CAPITALS, SMALL), F.lit(r"(\p{L}+)"), F.lit(1))


def count_words(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """How often each word stands in the pages' text and in their URLs: ``word``, ``n``.

    Of host names only hyphenated ones count, whose words are told apart.
    """
    host, path = host_and_path(url)
    hyphenated = F.array_join(F.filter(F.split(host, r"\."), lambda label: label.contains("-")), " ")
    text = F.regexp_replace(F.coalesce(html, F.lit("")), r"<[^<>]*+>", " ")
    words = pages.select(F.explode(letter_runs(F.concat_ws(" ", text, hyphenated, path))).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n"))


def split_name(name: str, counts: dict[str, int], total: int) -> list[str]:
    """The most likely words of a name; an unknown one costs more with each letter."""
    rare = math.log(total + 1)
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        options = []
        for start in range(max(0, end - LONGEST_WORD), end):
            n = counts.get(name[start:end])
            cost = rare - math.log(n) if n else rare + (end - start) * math.log(10)
            options.append((best[start][0] + cost, start))
        best.append(min(options))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def split_hosts(hosts: DataFrame, words: DataFrame) -> DataFrame:
    """The words of each distinct ``host``: ``host``, ``words``.

    Each distinct run of letters is split once.  Its parts are looked up by
    a join, so the word counts may be of any size.
    """
    python_ready(hosts.sparkSession)
    size = F.length("word")
    known = written(
        words.where((size > 1) & (size <= LONGEST_WORD))
        .unionByName(hosts.sparkSession.createDataFrame([(w, 1) for w in TELLING_WORDS], "word string, n long"))
        .groupBy("word").agg(F.sum("n").alias("n")),
        "url_words",
    )
    total = known.agg(F.sum("n")).first()[0]

    @F.arrow_udf("array<string>")
    def likeliest(names: pa.Array, found: pa.Array) -> pa.Array:
        pairs = zip(names.to_pylist(), found.to_pylist())
        return pa.array(
            [split_name(name, {f["word"]: f["n"] for f in parts}, total) for name, parts in pairs], pa.list_(pa.string())
        )

    placed = hosts.select("host", F.posexplode(letter_runs(F.col("host"))).alias("place", "name"))
    names = placed.select("name").distinct()
    begun = names.select("name", F.explode(F.sequence(F.lit(1), F.length("name"))).alias("start"))
    sizes = F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.length("name") - F.col("start") + 1))
    parts = begun.select("name", "start", F.explode(sizes).alias("letters")).where("letters > 1")
    parts = parts.select("name", F.col("name").substr(F.col("start"), F.col("letters")).alias("word"))
    found = parts.join(known, "word").groupBy("name").agg(F.collect_set(F.struct("word", "n")).alias("found"))
    none = F.array().cast("array<struct<word: string, n: bigint>>")
    read = names.join(found, "name", "left").select("name", likeliest("name", F.coalesce("found", none)).alias("words"))
    in_order = F.array_sort(F.collect_list(F.struct("place", "words")))
    return placed.join(read, "name").groupBy("host").agg(F.flatten(in_order["words"]).alias("words"))


def features(tokens: DataFrame) -> DataFrame:
    return HashingTF(numFeatures=FEATURES, inputCol="tokens", outputCol="features").transform(tokens)


class UrlModel(NamedTuple):
    """``bayes`` takes unwanted and wanted URLs for equally common; ``odds`` is how common they are."""

    bayes: NaiveBayesModel
    odds: float

    def score(self, urls: DataFrame) -> DataFrame:
        """Add ``score``, the probability that a URL with these ``tokens`` is unwanted."""
        unwanted = vector_to_array("probability")[1]
        weighed = unwanted * self.odds
        return self.bayes.transform(features(urls)).withColumn("score", weighed / (weighed + 1 - unwanted))


def train_url_model(urls: DataFrame) -> UrlModel:
    """Learn from ``tokens`` of URLs, which are unwanted where ``words``, those of their host, hold a telling one.

    Both kinds weigh the same in all: else, words that neither has often
    would speak for the rarer kind.  Each telling word counts as ``GIVEN``
    further URLs, so a model can be trained on any table, an empty one too.
    """
    telling = F.array(*map(F.lit, TELLING_WORDS))
    labelled = urls.select("tokens", F.arrays_overlap("words", telling).cast("double").alias("label"))
    numbers = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    wanted, unwanted = numbers.get(0.0, 0), numbers.get(1.0, 0)
    given = [([w], 1.0, float(GIVEN)) for w in TELLING_WORDS] + [([], 0.0, 1.0)]
    balance = (unwanted + GIVEN * len(TELLING_WORDS)) / (wanted + 1)
    rows = labelled.withColumn("weight", F.when(F.col("label") == 0, balance).otherwise(1.0)).unionByName(
        urls.sparkSession.createDataFrame(given, "tokens array<string>, label double, weight double")
    )
    bayes = NaiveBayes(modelType="multinomial", smoothing=0.01, weightCol="weight").fit(features(rows))
    return UrlModel(bayes, (unwanted + 1) / (wanted + 2))


def judge_urls(pages: DataFrame, words: DataFrame, rules: Sequence[Rule] = (), url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``host_words``, ``rule``, ``score`` and ``verdict`` to each page.

    ``verdict`` is ``allow`` or ``block``: that of the longest rule that fits
    (the first of equally long ones; ``rule`` is its host and path), else
    ``block`` where ``score``, the model's probability of an unwanted URL, is
    over a half.  ``words`` are counts as of ``count_words``.  A URL that is
    null or has no ``://`` has an empty host and path and no words, and is
    judged by how common unwanted URLs are.  Repeated rows are judged alike;
    columns of the six names are replaced.
    """
    host, path = host_and_path(url)
    added = ("host", "path", "host_words", "rule", "score", "verdict")
    whole = F.struct(*(F.col(f"`{c}`") for c in pages.columns if c not in added or c == url)).alias("page")
    hosts = written(split_hosts(pages.select(host.alias("host")).distinct(), words), "host_words")

    def with_tokens(urls: DataFrame) -> DataFrame:
        known = urls.join(hosts, "host", "left").withColumn("words", F.coalesce("words", F.array().cast("array<string>")))
        return known.withColumn("tokens", F.concat("words", letter_runs(F.col("path"))))

    model = train_url_model(with_tokens(pages.select(host.alias("host"), path.alias("path"))))
    scored = model.score(with_tokens(pages.select(whole, host.alias("host"), path.alias("path"))))

    fits, verdicts = [], []
    for rule in sorted(rules, key=lambda r: -len(r.host + r.path)):
        under = (F.col("host") == rule.host) | F.col("host").endswith(f".{rule.host}")
        fit = under & F.col("path").startswith(rule.path)
        fits.append(F.when(fit, rule.host + rule.path))
        verdicts.append(F.when(fit, rule.verdict))
    return scored.select(
        "page.*", "host", "path", F.col("words").alias("host_words"),
        F.coalesce(*fits, F.lit(None).cast("string")).alias("rule"), "score",
        F.coalesce(*verdicts, F.when(F.col("score") > 0.5, "block").otherwise("allow")).alias("verdict"),
    )
