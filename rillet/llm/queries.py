"""The operators applied to whole tables of a folder, with compact results.

Each function takes (spark, folder) and reads ``<folder>/<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.collocations import collocations
from rillet.llm.languages import identify_languages, train_language_model
from rillet.llm.licenses import recognise_licenses
from rillet.llm.mixing import mix_sources
from rillet.llm.near_texts import near_duplicate_texts
from rillet.llm.near_vectors import near_duplicate_vectors
from rillet.llm.packing import pack_documents
from rillet.llm.personal_data import BASE_KINDS, find_personal_data, train_span_model
from rillet.llm.sharding import shard_documents
from rillet.llm.spelling import count_latin_words, spelling_variants
from rillet.llm.token_counts import count_tokens, ranked_scores
from rillet.llm.top_k import top_inner_products
from rillet.llm.url_filter import Rule, count_words, judge_urls
from rillet.llm.vectors import usable
from rillet.sources.tables import read_table

#: Weights dealt to the sources in code-point order, again and again.
SOURCE_WEIGHTS = (5, 2, 1)
#: House rules that come before the URL model.
URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a 5:2:1 mix of the sources takes."""
    mixed = mix_sources(read_table(spark, folder, "documents"), SOURCE_WEIGHTS)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "repeats")


def deduplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links, group and kept representative of each embedding at cosine 0.9."""
    found = near_duplicate_vectors(read_table(spark, folder, "embeddings"), least=0.9)
    return found.select("vec_id", "n_links", "component_id", "kept")


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences stated in each document that has a known licence sentence."""
    found = recognise_licenses(read_table(spark, folder, "documents"))
    return found.select("doc_id", "licenses", "license_sentences").where(F.size("license_sentences") > 0)


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document; a quarter, drawn by id, is held out from training."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = identify_languages(docs, train_language_model(docs, usable=~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in training sequences of 2048 tokens, with a checksum of their ids."""
    pieces = pack_documents(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Words and unigram tokens of each document."""
    scores = ranked_scores(tokenizer_file("piece_bpe_32k.model"))
    return count_tokens(read_table(spark, folder, "documents"), scores).select("doc_id", "n_words", "n_tokens")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches by integer inner product for every twentieth embedding."""
    vectors = read_table(spark, folder, "embeddings").where(usable("embedding"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    found = top_inner_products(vectors.withColumn("embedding", whole), F.col("vec_id") % 20 == 0)
    return found.withColumn("score", F.col("score").cast("long"))


def deduplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group and kept representative of each document at a shingle similarity of 0.85."""
    found = near_duplicate_texts(read_table(spark, folder, "documents"), percent=85)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def find_document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of each document: counts and a checksum of the exact spans, and all spans."""
    docs = read_table(spark, folder, "documents")
    found = find_personal_data(docs, train_span_model(docs))
    base = F.filter("spans", lambda s: s["base"])

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind):
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(number, BASE_KINDS),
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans")
    )


def assign_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of near-equal bytes, equal texts together, with each document's place."""
    checksum = F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary"))
    docs = read_table(spark, folder, "documents").withColumn("text_crc32", checksum)
    return shard_documents(docs, shards=16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to take each page, by house rules and else by the words of its URL."""
    pages = read_table(spark, folder, "pages")
    found = judge_urls(pages.select("page_id", "url"), count_words(pages), URL_RULES)
    return found.select("page_id", "host", "path", "rule", "verdict", "score", "host_words")


def mine_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language that most exceed chance, among those with 100 occurrences."""
    return collocations(read_table(spark, folder, "documents"))


def group_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among the words of all documents.

    One of 199 words loses a letter first, so that known variants are among them.
    """
    words = count_latin_words(read_table(spark, folder, "documents"), letters=6, least=5, one_in=199)
    return spelling_variants(words, times=5)
