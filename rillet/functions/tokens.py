"""Tokens: maximal runs of characters that are not white space.

White space is the set Python's ``str.split()`` splits on: U+0009-U+000D,
U+001C-U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029,
U+202F, U+205F and U+3000.  Case, punctuation and code points are kept as
they are.  The same pattern works in Java regular expressions (Spark) and
RE2 (DuckDB); it is passed as a literal so that the SQL parser does not
unescape it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The white-space class of Python's str.split(), as a regular expression.
WHITESPACE_CLASS = (
    r"\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
TOKEN_PATTERN = f"[^{WHITESPACE_CLASS}]+"
EDGE_WHITESPACE_PATTERN = f"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$"


def tokens(line: Column) -> Column:
    """Array of the tokens of ``line`` (empty for NULL or blank lines)."""
    return F.coalesce(
        F.regexp_extract_all(line, F.lit(TOKEN_PATTERN), F.lit(0)),
        F.array().cast("array<string>"),
    )


def strip_whitespace(text: Column) -> Column:
    """``text`` without white space at either end."""
    return F.regexp_replace(text, F.lit(EDGE_WHITESPACE_PATTERN), F.lit(""))


def explode_tokens(df: DataFrame, column: str = "line", keep: list[str] | None = None,
                   with_position: bool = False) -> DataFrame:
    """One row per token occurrence; ``pos`` is its 0-based index in the line."""
    keep = keep or []
    if with_position:
        return df.select(*keep, F.posexplode(tokens(F.col(column))).alias("pos", "word"))
    return df.select(*keep, F.explode(tokens(F.col(column))).alias("word"))
