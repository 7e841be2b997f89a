"""Recognise licence texts from their sentences, with native expressions only.

A text is cut into sentences, each sentence is normalised and looked up in a
table of known licence sentences, and the row of sentence identifiers is
matched against ordered rules.  Everything happens inside the row: no
shuffle, no Python.
"""

from __future__ import annotations

import re
import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.frames import fresh

#: Known sentences by identifier, as licences and their notices word them.  Each is
#: one sentence as ``sentence_end`` cuts them: a notice with a semicolon has two.
SENTENCES: dict[str, str] = {
    "apache-licensed": "Licensed under the Apache License, Version 2.0",
    "apache-notice": 'Licensed under the Apache License, Version 2.0 (the "License")',
    "apache-compliance": "you may not use this file except in compliance with the License",
    "apache-copy": "You may obtain a copy of the License at",
    "apache-as-is": 'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied',
    "mit-released": "Released under the MIT License",
    "mit-licensed": "Licensed under the MIT License",
    "mit-title": "The MIT License (MIT)",
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions',
    "mit-keep": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "gpl3-work": "This work is licensed under the GNU General Public License, version 3",
    "gpl-free": "This program is free software",
    "gpl3-later": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "gpl2-later": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License, or (at your option) any later version",
    "gpl-terms": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "version2-later": "either version 2 of the License, or (at your option) any later version",
    "version3-later": "either version 3 of the License, or (at your option) any later version",
    "version21-later": "either version 2.1 of the License, or (at your option) any later version",
    "lgpl-terms": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    "lgpl21-later": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 2.1 of the License, or (at your option) any later version",
    "lgpl3-later": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "lgpl3-text": "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the GNU General Public License, supplemented by the additional permissions listed below",
    "agpl-terms": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    "agpl3-later": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "mpl-subject": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "unlicense-free": "This is free and unencumbered software released into the public domain",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-name": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
    "cc-by-sa": "Licensed under CC BY-SA 4.0",
    "cc-by": "Licensed under CC BY 4.0",
    "cc0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
}

#: Rules by licence: identifiers that must follow one another among a text's known sentences.
RULES: dict[str, tuple[tuple[str, ...], ...]] = {
    "Apache-2.0": (("apache-licensed",), ("apache-notice", "apache-compliance", "apache-copy")),
    "MIT": (("mit-released",), ("mit-licensed",), ("mit-grant", "mit-keep")),
    "GPL-3.0-only": (("gpl3-work",),),
    "GPL-3.0-or-later": (("gpl-free", "gpl3-later"), ("gpl-free", "gpl-terms", "version3-later")),
    "GPL-2.0-or-later": (("gpl-free", "gpl2-later"), ("gpl-free", "gpl-terms", "version2-later")),
    "LGPL-2.1-or-later": (("lgpl21-later",), ("lgpl-terms", "version21-later")),
    "LGPL-3.0-or-later": (("lgpl3-later",), ("lgpl-terms", "version3-later")),
    "LGPL-3.0-only": (("lgpl3-text",),),
    "AGPL-3.0-or-later": (("agpl3-later",), ("agpl-terms", "version3-later")),
    "MPL-2.0": (("mpl-subject",),),
    "ISC": (("isc-grant",), ("isc-grant-and",)),
    "0BSD": (("0bsd-grant",),),
    "Unlicense": (("unlicense-free",),),
    "Zlib": (("zlib-grant",),),
    "BSD-3-Clause": (("bsd-grant", "bsd-source", "bsd-binary", "bsd-name"),),
    "BSD-2-Clause": (("bsd-grant", "bsd-source", "bsd-binary"),),
    "CC-BY-NC-4.0": (("cc-by-nc",),),
    "CC-BY-SA-4.0": (("cc-by-sa",),),
    "CC-BY-4.0": (("cc-by",),),
    "CC0-1.0": (("cc0",),),
}

#: Names of licences as notices ("This project is licensed under ...") give them, in the form of ``plain_name``.
NAMES: dict[str, tuple[str, ...]] = {
    "MIT": ("mit", "expat"),
    "Apache-2.0": ("apache 2", "apache software 2", "asl 2"),
    "BSD-2-Clause": ("bsd 2 clause", "2 clause bsd", "simplified bsd"),
    "BSD-3-Clause": ("bsd 3 clause", "3 clause bsd", "new bsd", "modified bsd"),
    "0BSD": ("0bsd", "zero clause bsd", "bsd zero clause"),
    "ISC": ("isc",),
    "Unlicense": ("unlicense",),
    "Zlib": ("zlib",),
    "BSL-1.0": ("boost software 1", "boost 1", "bsl 1"),
    "MPL-2.0": ("mozilla public 2", "mpl 2"),
    "EPL-2.0": ("eclipse public 2", "epl 2"),
    "CC0-1.0": ("cc0", "cc0 1", "cc0 1 universal", "creative commons zero 1 universal"),
    **{
        f"{short.upper()}-{number}{dot}-{end}": tuple(
            f"{name} {number}{dot.replace('.', ' ').removesuffix(' 0')}{more}"
            for name in (short, f"{long}general public", f"{long}gpl") for more in mores
        )
        for short, long, number, dot in (
            ("gpl", "", 2, ".0"), ("gpl", "", 3, ".0"), ("lgpl", "lesser ", 2, ".1"), ("lgpl", "lesser ", 3, ".0"),
            ("agpl", "affero ", 3, ".0"),
        )
        for end, mores in (
            ("only", ("", " only")),
            ("or-later", (" or later", " or any later", " or at your option any later")),
        )
    },
    **{
        f"CC-{short.upper().replace(' ', '-')}-{version}.0": tuple(
            f"{name} {version}{place}"
            for name in (f"cc {short}", f"creative commons {long}") for place in ("", " international", " unported")
        )
        for version in (3, 4)
        for short, long in (
            ("by", "attribution"), ("by sa", "attribution sharealike"), ("by nc", "attribution noncommercial"),
            ("by nd", "attribution noderivatives"), ("by nc sa", "attribution noncommercial sharealike"),
            ("by nc nd", "attribution noncommercial noderivatives"),
        )
    },
}

NOT_WORD = r"[^\p{L}\p{N}]+"
#: How notices open that name their licence, as normalised words.
NOTICE = (
    r"(?:(?:(?:this|the|all) )?(?:source )?(?:project|software|file|work|program|library|code|package|repository"
    r"|module|document|documentation|content|dataset|data|text|article|tool|app|application|plugin)"
    r"(?: (?:in|of) this (?:project|repository|file|package))?(?: and the accompanying materials)? (?:is|are) )?"
    r"(?:(?:free|open|source|also|made|and) ){0,3}(?:licensed|released|distributed|published|provided|available) under "
)
#: What may follow the name of the licence in a notice.
NOTICE_REST = r"(?: the license)?(?: (?:see|http|https|which|found|as found|as described|a copy) .*)?$"


def _ends(sentences: Mapping[str, str], words: slice) -> str:
    """The first or last words of the known sentences as regex alternatives."""
    ends = {tuple(re.findall(r"[^\W_]+", s)[words]) for s in sentences.values()}
    return "|".join(r"[^\p{L}\p{N}]{1,6}".join(map(re.escape, words)) for words in sorted(ends))


def sentence_end(sentences: Mapping[str, str]) -> str:
    """Where sentences end: at stops before white space (but not in "v. 2.0"), at
    empty lines, and at a line break next to the first or last words of a known
    sentence or notice.  Any other line break is white space inside a sentence."""
    notice = NOTICE.replace(" ", r"[^\p{L}\p{N}]{1,6}")
    return (
        r"(?i)(?!(?<=\bv)\.\s\d)[.:;!?]+(?=\s|$)|\n\s*\n"
        # A notice that names its licence starts a line, and ends one unless the name goes on.
        rf"|(?<!\bnot)\n(?=[^\p{{L}}\p{{N}}\n]*{notice})"
        r"|\n(?<=\bunder\b[^\n]{1,80}\b(?:licen[sc]e|later|only|clause|international|unlicense|mit|isc|[\p{L}-]*v?\d)[^\p{L}\p{N}\n]{0,4}\n)"
        r"(?![^\p{L}\p{N}\n]*(?:licen[sc]e|v(?:ersion)?\b|v?\d|or|only|international|unported)\b)"
        rf"|(?<!\bnot)\n(?=[^\p{{L}}\p{{N}}\n]*(?:{_ends(sentences, slice(5))}))"
        rf"|\n(?<=(?:{_ends(sentences, slice(-5, None))})[^\p{{L}}\p{{N}}\n]{{0,4}}\n)"
    )


def normalised(sentence: str) -> str:
    """Small letters and digits with single spaces between words."""
    return " ".join(re.findall(r"[^\W_]+", sentence.lower()))


def normalised_column(sentence: Column) -> Column:
    # Known sentences are ASCII; lower() would first build case tables of all of Unicode.
    small = F.translate(sentence, string.ascii_uppercase, string.ascii_lowercase)
    return F.trim(F.regexp_replace(small, NOT_WORD, " "))


def plain_name(notice: Column) -> Column:
    """The licence name in a normalised notice without filling words: "apache 2", "gpl 3 or later"."""
    name = F.regexp_replace(F.regexp_replace(notice, f"^{NOTICE}", ""), NOTICE_REST, "")
    name = F.regexp_replace(name, r"\b(?:a|the|terms|of|gnu|version|licen[sc]e|v)\b|(?<=\d) 0\b|v(?=\d)", " ")
    return F.trim(F.regexp_replace(name, " +", " "))


def recognise_licenses(
    docs: DataFrame,
    sentences: Mapping[str, str] = SENTENCES,
    rules: Mapping[str, Sequence[Sequence[str]]] = RULES,
    text: str = "text",
) -> DataFrame:
    """Add ``license_sentences`` and ``licenses`` to each document.

    ``license_sentences`` lists the identifiers of the known sentences in the
    order of the whole text.  ``licenses`` lists, sorted, the licences with a
    rule whose identifiers follow one another there; a licence is left out
    where its sentences are only the start of a longer rule that matches.
    Text between known sentences does not matter, and a sentence must match
    as a whole, whatever its case, punctuation and line breaks.  A notice such
    as "This project is licensed under the MIT License" is known by the
    licence it names; its identifier is that licence's with ``-notice``.
    Null and empty texts have two empty lists.  Repeated rows are treated
    alike, and columns of the two names are replaced.
    """
    known = F.create_map(
        *[F.lit(x) for name, wording in sentences.items() for x in (normalised(wording), f"<{name}>")]
    )
    names = F.create_map(
        *[F.lit(x) for licence, forms in NAMES.items() for form in forms for x in (form, f"<{licence}-notice>")]
    )
    rules = {**{licence: () for licence in NAMES}, **rules}
    rules = {licence: (*rule, *([(f"{licence}-notice",)] if licence in NAMES else [])) for licence, rule in rules.items()}
    notice = NOTICE.replace(" ", NOT_WORD)
    opening = rf"(?i)^[^\p{{L}}\p{{N}}]*(?:{_ends(sentences, slice(2))}|{notice})"
    found, order = fresh("found"), fresh("order")

    def identifier(s: Column) -> Column:
        return F.coalesce(known[s], F.when(s.rlike(f"^{NOTICE}"), names[plain_name(s)]))

    parts = F.split(F.coalesce(F.col(text), F.lit("")), sentence_end(sentences))
    # Only sentences that open like a known one are normalised and looked up.
    likely = F.filter(parts, lambda s: s.rlike(opening))
    docs = docs.withColumn(found, F.array_compact(F.transform(F.transform(likely, normalised_column), identifier)))
    docs = docs.withColumn(order, F.array_join(found, ""))

    tagged = {
        "".join(f"<{s}>" for s in rule): name for name, alternatives in rules.items() for rule in alternatives
    }

    def matches(rule: str) -> Column:
        rest = F.col(order)
        for longer in sorted((r for r in tagged if r != rule and r.startswith(rule)), key=len, reverse=True):
            rest = F.replace(rest, F.lit(longer), F.lit(""))
        return F.contains(rest, F.lit(rule))

    hits = [F.when(matches(rule), F.lit(name)) for rule, name in tagged.items()]
    return (
        docs.withColumn("license_sentences", F.transform(found, lambda s: F.btrim(s, F.lit("<>"))))
        .withColumn("licenses", F.array_sort(F.array_distinct(F.array_compact(F.array(*hits)))))
        .drop(found, order)
    )
