"""A training corpus from raw documents: identify, deduplicate, redact, mix, pack.

Each stage takes (spark, docs, folder) and returns what the next one reads;
``run`` writes every stage's result as Parquet to the shared checkpoint
folder, so a later stage never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.frames import written
from rillet.llm.languages import identify_languages, train_language_model
from rillet.llm.mixing import mix_sources
from rillet.llm.near_texts import near_duplicate_texts
from rillet.llm.packing import pack_documents
from rillet.llm.personal_data import find_personal_data, train_span_model
from rillet.llm.queries import SOURCE_WEIGHTS, tokenizer_file
from rillet.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts in no recognisable language; a missing label is filled in.

    Where no text is labelled, languages cannot be told apart: every text with
    a letter is kept, as ``und``.
    """
    model = train_language_model(docs)
    kept = F.col("accepted") if model.languages else F.col("text").rlike(r"\p{L}")
    found = identify_languages(docs, model).where(kept)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, also where ids repeat or are missing."""
    # Written down, as row numbers could differ each time they are computed.
    rows = written(docs.select(*COLUMNS, F.monotonically_increasing_id().alias("row")), "numbered_documents")
    return near_duplicate_texts(rows, percent=80, key="row").where("kept").select(*COLUMNS)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind."""
    found = find_personal_data(docs, train_span_model(docs))
    return found.withColumn("text", F.col("redacted")).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as the 5:2:1 mix of sources asks for."""
    mixed = mix_sources(docs, SOURCE_WEIGHTS).where("repeats > 0")
    return mixed.select(*COLUMNS, F.explode(F.array_repeat(F.lit(0), F.col("repeats"))).alias("copy")).drop("copy")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids in sequences of 2048."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed pieces."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
