"""The corpus pipeline on tables with repeated, missing or no values."""

from __future__ import annotations

from cases import empty_documents, odd_documents, prose
from pyspark.sql import functions as F

import corpus_pipeline


def test_one_of_each_group_stays_whatever_its_ids(spark):
    text, other = prose(21, 60), prose(22, 60)
    rows = [(100, text, "en", "a", 1)] * 3 + [(101, text, "en", "b", 1)] + [(None, other, "en", "a", 1)] * 2
    docs = odd_documents(spark, rows).where("doc_id >= 100 or (doc_id is null and n_chars = 1)")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(r.text for r in kept) == sorted([text, other])


def test_run_on_an_empty_table(spark, tmp_path):
    empty_documents(spark).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_run_without_labels(spark, tmp_path):
    rows = [(100 + i, prose(30 + i, 40), None, "a", 1) for i in range(4)]
    docs = odd_documents(spark, rows).where("doc_id >= 100 or doc_id <= 3").withColumn("lang", F.lit(None).cast("string"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert sorted((r.doc_id, r.lang) for r in kept) == [(100 + i, "und") for i in range(4)]
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {100, 101, 102, 103}
