"""Rows that every text operator must take: nulls, empty and long texts, ties, repeats.

All texts are made up for the tests.
"""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, block int, member string"


def prose(seed: int, words: int) -> str:
    """Made-up words, the same for the same seed."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 6))) for _ in range(words))


def odd_documents(spark, more=()):
    """Documents with nulls in any column, an extra column for clashing names, and a repeated row."""
    rows = [
        (1, None, "en", "a", None), (2, "", "en", "a", 0), (3, " \t\n", None, "b", 3), (4, "one", None, None, 3),
        (5, "one two three four", "en", None, 18), (6, prose(1, 60), "en", "a", None),
        (7, prose(1, 60), "en", "b", None), (7, prose(1, 60), "en", "b", None),
        (8, prose(2, 30_000), "de", "a", None), (9, " ÀÉ  x\u0001", "fr", "c", 5), (10, "12 345 !?", "fr", "c", 9),
        (None, prose(3, 20), "en", "a", None), (11, "a" * 100_000, None, "a", 100_000), *more,
    ]
    return spark.createDataFrame([(*r, "x", 3, "y") for r in rows], SCHEMA)


def empty_documents(spark):
    return spark.createDataFrame([], SCHEMA)
