"""Merchant name keys.

Payments spell merchant names as the payer's app sent them: padded, in
another case or with decomposed accents.  The native key trims white space
at both ends and lower-cases; the Python key of
:func:`python_merchant_key` also applies NFC normalization, collapses inner
white space and uses full Unicode case folding.
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from rillet.functions.tokens import strip_whitespace

_INNER_SPACE = re.compile(r"\s+")


def name_key(text: Column) -> Column:
    """Text trimmed of white space at both ends and lower-cased."""
    return F.lower(strip_whitespace(text))


def merchant_key(text: str | None) -> str | None:
    """NFC, trim, collapse inner white space, case-fold."""
    if text is None:
        return None
    folded = unicodedata.normalize("NFC", text).strip()
    return _INNER_SPACE.sub(" ", folded).casefold()


def _per_code_point(text: Column, full_mapping, special: dict[str, str]) -> Column:
    """Apply a case mapping one code point at a time, keeping a code point
    whose full mapping would expand it into several (simple mapping).
    ``special`` lists simple mappings that differ from that rule."""

    def one(c: Column) -> Column:
        out = F.when(F.char_length(full_mapping(c)) == 1, full_mapping(c)).otherwise(c)
        for source, target in special.items():
            out = F.when(c == source, F.lit(target)).otherwise(out)
        return out

    chars = F.regexp_extract_all(text, F.lit("(?s)."), F.lit(0))
    return F.array_join(F.transform(chars, one), "")


# Greek small letters with iota subscript: the full mapping writes the iota as
# a letter of its own, the simple one keeps it under the capital.
GREEK_SMALL = "ᾀᾁᾂᾃᾄᾅᾆᾇᾐᾑᾒᾓᾔᾕᾖᾗᾠᾡᾢᾣᾤᾥᾦᾧᾳῃῳ"
GREEK_CAPITAL = "ᾈᾉᾊᾋᾌᾍᾎᾏᾘᾙᾚᾛᾜᾝᾞᾟᾨᾩᾪᾫᾬᾭᾮᾯᾼῌῼ"


def simple_upper(text: Column) -> Column:
    """Upper case by Unicode simple case mapping (``ß`` stays ``ß``)."""
    return F.translate(_per_code_point(text, F.upper, {}), GREEK_SMALL, GREEK_CAPITAL)


def simple_lower(text: Column) -> Column:
    """Lower case by Unicode simple case mapping (``İ`` becomes ``i``)."""
    # U+0130 LATIN CAPITAL LETTER I WITH DOT ABOVE lower-cases to plain i.
    return _per_code_point(text, F.lower, {"\u0130": "i"})
