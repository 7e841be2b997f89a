"""Text operators against plain Python versions and exact round trips."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import defaultdict
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from cases import empty_documents, odd_documents, prose
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from rillet.llm import queries
from rillet.llm.languages import identify_languages, train_language_model
from rillet.llm.licenses import SENTENCES, recognise_licenses
from rillet.llm.mixing import fill_exactly, mix_sources, share_targets
from rillet.llm.near_texts import near_duplicate_texts
from rillet.llm.packing import pack_documents
from rillet.llm.personal_data import base_spans, find_personal_data, train_span_model
from rillet.llm.sharding import differencing, shard_documents
from rillet.llm.token_counts import LONG_WORD, Pieces, count_tokens, ranked_scores, word_tokens

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BPE = queries.tokenizer_file("byte_bpe_50k.json")


def words(text):
    return WORD.findall(text or "")


# Mixing


def test_targets_are_shared_again_until_no_source_is_over():
    assert share_targets([10, 100, 100], [5, 2, 1], 210, 3) == [30, 120, 60]
    assert sum(share_targets([5, 7, 1000], [100, 1, 1], 900, 3)) == pytest.approx(900)
    assert share_targets([], [], 0, 3) == []


def test_exact_fill_finds_the_nearest_sum():
    lengths, counts = np.array([7, 5, 3]), np.array([2, 1, 3])
    sums = {7 * a + 5 * b + 3 * c for a, b, c in product(range(3), range(2), range(4))}
    for budget in range(29):
        taken = fill_exactly(lengths, counts, budget)
        assert (taken <= counts).all()
        assert (taken * lengths).sum() in sums
        assert abs((taken * lengths).sum() - budget) == min(abs(s - budget) for s in sums)


def test_mix_meets_its_targets(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    rows = mix_sources(docs, (5, 2, 1), rows_per_block=20).collect()
    size = {r.doc_id: len(words(r.text)) for r in rows}
    taken, sums = defaultdict(int), defaultdict(lambda: {0})
    for r in rows:
        sums[r.source] |= {s + r["size"] for s in sums[r.source]}
        assert r["size"] == size[r.doc_id] and r.taken == r.repeats * r["size"] and 0 <= r.repeats <= 3
        taken[r.source] += r.taken
    for r in rows:
        rest = r.target % r.source_size
        assert abs(taken[r.source] - r.target) <= min(abs(s - rest) for s in sums[r.source]) + 1
    again = mix_sources(docs.orderBy("text").repartition(5), (5, 2, 1), rows_per_block=20)
    assert sorted((r.doc_id, r.taken) for r in again.collect()) == sorted((r.doc_id, r.taken) for r in rows)


def test_mix_of_odd_rows(spark):
    rows = mix_sources(odd_documents(spark), {"a": 1, None: 3}).collect()
    assert len(rows) == 13
    assert all(r.taken == 0 for r in rows if r.source in ("b", "c") or not words(r.text))
    assert all(r.repeats == 3 for r in rows if r.source is None)
    assert mix_sources(empty_documents(spark), (1,)).count() == 0


# Near-duplicate texts


def shingles(text):
    w = [x.translate({c: c + 32 for c in range(65, 91)}) for x in words(text)]
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def groups_by_hand(rows, percent):
    root = {i: i for i, _ in rows}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    sets = {i: shingles(t) for i, t in rows}
    for a, b in combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * len(sets[a] | sets[b]):
            x, y = sorted((top(a), top(b)))
            root[y] = x
    return {i: (len(sets[i]), top(i)) for i in sets}


def family(seed, size, changes):
    """Copies of one made-up text, each with some words replaced."""
    base, out = prose(seed, 90).split(), []
    for i in range(size):
        copy = list(base)
        for j in np.random.default_rng(seed * 1000 + i).integers(0, len(copy), i % changes):
            copy[j] = f"w{i}x{j}"
        out.append(" ".join(copy).upper() if i % 2 else "  ".join(copy))
    return out


@pytest.mark.parametrize("percent", [80, 85])
def test_near_copies_by_hand(spark, percent, monkeypatch):
    monkeypatch.setattr("rillet.llm.near_texts.BLOCK_TEXTS", 7)
    rows = [(100 + i, t) for i, t in enumerate(family(5, 60, 6) + family(6, 9, 2) + [prose(9, 50)])]
    docs = odd_documents(spark, [(i, t, "en", "a", None) for i, t in rows])
    found = near_duplicate_texts(docs, percent).collect()
    plain = {r.doc_id: r.text for r in found if r.doc_id is not None}
    by_hand = groups_by_hand(list(plain.items()), percent)
    assert len(found) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == by_hand
    assert all(r.kept == (r.doc_id is None or r.doc_id == r.component_id) for r in found)
    assert near_duplicate_texts(empty_documents(spark), percent).count() == 0


# Packing


def test_packing_round_trip(spark):
    docs = odd_documents(spark, [(20, "a  b \n c's <|endoftext|> don't go", "en", "a", 1)]).repartition(3)
    tokenizer = Tokenizer.from_file(BPE)
    pieces = pack_documents(docs, BPE, length=64).collect()
    texts = defaultdict(list)
    for r in docs.collect():
        texts[r.doc_id].append(r.text or "")
    whole = defaultdict(int)
    sequences = defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4")
        expected = [*tokenizer.encode(texts[p.doc_id][0], add_special_tokens=False).ids, 1]
        assert len(ids) == p.length and p.doc_tokens == len(expected)
        assert ids.tolist() == expected[p.start : p.start + p.length]
        whole[p.doc_id] += p.length
        sequences[p.sequence_id].append((p.offset, p.length))
    for doc, same in texts.items():
        assert whole[doc] == len(same) * (len(tokenizer.encode(same[0], add_special_tokens=False).ids) + 1)
    assert sorted(sequences) == list(range(len(sequences)))
    for sequence, parts in sequences.items():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end == 64 or sequence == len(sequences) - 1
    assert pack_documents(empty_documents(spark), BPE).count() == 0


def test_packed_documents_of_a_table(spark, small):
    tokenizer = Tokenizer.from_file(BPE)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    for p in queries.pack_sequences(spark, small).collect():
        ids = [*tokenizer.encode(texts[p.doc_id], add_special_tokens=False).ids, 1][p.start : p.start + p.length]
        assert zlib.crc32(np.array(ids, "<u4").tobytes()) == p.ids_crc32


# Token counts


def test_counts_equal_an_unigram_tokenizer(spark, odd):
    scores = ranked_scores(queries.tokenizer_file("piece_bpe_32k.model"))
    model = Tokenizer(Unigram([("<unk>", -100.0), *scores.items()], 0, False))
    docs = spark.read.parquet(f"{odd}/documents.parquet").limit(60)
    known = set("".join(scores))
    for r in count_tokens(docs, scores).collect():
        found = words(r.text)
        assert r.n_words == len(found)
        if set("".join(found)) <= known:
            assert r.n_tokens == sum(len(model.encode("▁" + w).ids) for w in found)


def test_trie_finds_the_best_spelling():
    scores = {"a": -3.0, "b": -3.0, "ab": -4.0, "ba": -3.5, "aba": -9.0}
    pieces = Pieces(scores)

    def best(word):
        if not word:
            return 0.0, 0
        return max(
            (best(word[:-n])[0] + scores[word[-n:]], best(word[:-n])[1] + 1)
            for n in range(1, 4) if word[-n:] in scores
        )

    words = ["".join(w) for n in (1, 4, 7) for w in product("ab", repeat=n)]
    found = word_tokens(pa.array(words, pa.large_string()), pieces)
    assert found.tolist() == [best(word)[1] for word in words] == [pieces.count_alone(w) for w in words]
    odd = ["aé", "€", "a" * (LONG_WORD + 1), "😀b", "a" * LONG_WORD]
    assert word_tokens(pa.array(odd, pa.large_string()), pieces).tolist() == [3, 3, LONG_WORD + 1, 5, LONG_WORD]


def test_counts_of_odd_rows(spark):
    rows = count_tokens(odd_documents(spark), {"▁": -1.0, "a": -1.0}).collect()
    assert len(rows) == 13
    assert [(r.n_words, r.n_tokens) for r in rows if r.doc_id in (1, 2, 3)] == [(0, 0)] * 3
    assert [(r.n_words, r.n_tokens) for r in rows if r.doc_id == 11] == [(1, 100_001)]
    assert count_tokens(empty_documents(spark), {"a": -1.0}).count() == 0


# Licences


def test_licenses_follow_their_rules(spark):
    def text(*names):
        return "".join(SENTENCES[n].replace(" the ", "\n * the ") + ".\n" for n in names)

    bsd = ("bsd-grant", "bsd-source", "bsd-binary")
    cases = {
        text(*bsd, "bsd-name"): ["BSD-3-Clause"], text(*bsd): ["BSD-2-Clause"], text("bsd-source", "bsd-grant"): [],
        "Some code\nreleased under the MIT license\nand more": ["MIT"],
        "We talked about the MIT License. Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
        "Not released under the MIT License or any other": [],
        text("mit-grant") + "\n\nSomething else.\n" + text("mit-keep", "gpl3-work"): ["GPL-3.0-only", "MIT"],
    }
    rows = [(100 + i, t, "en", "a", 1) for i, t in enumerate(cases)]
    found = {r.doc_id: r.licenses for r in recognise_licenses(odd_documents(spark, rows)).collect()}
    assert [found[100 + i] for i in range(len(cases))] == list(cases.values())
    assert all(not licenses for doc, licenses in found.items() if doc is None or doc < 100)
    assert recognise_licenses(empty_documents(spark)).count() == 0


def test_every_known_sentence_is_found_as_worded(spark):
    rows = [(100 + i, f"{wording}.\n", "en", "a", 1) for i, wording in enumerate(SENTENCES.values())]
    found = {r.doc_id: r.license_sentences for r in recognise_licenses(odd_documents(spark, rows)).collect()}
    assert [found[100 + i] for i in range(len(SENTENCES))] == [[name] for name in SENTENCES]


@pytest.mark.parametrize("stop", [";", ","])
@pytest.mark.parametrize("version", [2, 3])
def test_gpl_notices(spark, version, stop):
    notice = f"""
    # This program is free software; you can redistribute it and/or modify
    # it under the terms of the GNU General Public License as published by
    # the Free Software Foundation{stop} either version {version} of the License, or
    # (at your option) any later version.
    """
    docs = odd_documents(spark, [(100, notice, "en", "a", 1)]).where("doc_id = 100")
    assert recognise_licenses(docs).first().licenses == [f"GPL-{version}.0-or-later"]


def test_notices_name_their_licence(spark):
    cases = {
        "# Tool\nThis project is licensed under the MIT License - see the [LICENSE.md](LICENSE.md) file for details.": ["MIT"],
        "This software is licensed under the Apache License 2.0\nand some more": ["Apache-2.0"],
        "This file is distributed under the terms of the GNU General Public\nLicense v3.0 or later.": ["GPL-3.0-or-later"],
        "Licensed under GPLv2": ["GPL-2.0-only"], "The code is released under the LGPL-2.1.": ["LGPL-2.1-only"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["CC-BY-SA-4.0"],
        "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy": ["MPL-2.0"],
        "This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General Public\n"
        "License as published by the Free Software Foundation; either\nversion 2.1 of the License, or (at your option) any later version.": ["LGPL-2.1-or-later"],
        "This project is not\nlicensed under the MIT License.": [], "This project is licensed under our own terms.": [],
    }
    rows = [(100 + i, t, "en", "a", 1) for i, t in enumerate(cases)]
    found = {r.doc_id: r.licenses for r in recognise_licenses(odd_documents(spark, rows)).collect()}
    assert {t: found[100 + i] for i, t in enumerate(cases)} == cases


# Languages


def test_languages_of_held_out_documents(spark, small):
    labels = {r.doc_id: r.lang for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    rows = queries.predict_languages(spark, small).collect()
    held = [r for r in rows if r.held_out]
    assert held and all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    assert sum(r.lang_pred == labels[r.doc_id] for r in held) >= 0.95 * len(held)
    assert sum(r.accepted for r in rows) >= 0.98 * len(rows)


def test_texts_of_an_unknown_language_are_rejected(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").where(F.col("text").rlike(r"\p{L}"))
    for known in (["de", "es", "fr"], ["en", "es"], ["en"]):
        model = train_language_model(docs.where(F.col("lang").isin(known)))
        rows = identify_languages(docs, model).collect()
        accepted = {k: [r.accepted for r in rows if (r.lang in known) == k] for k in (True, False)}
        assert sum(accepted[True]) >= 0.98 * len(accepted[True])
        assert sum(accepted[False]) <= 0.1 * len(accepted[False])


def test_a_long_text_is_judged_in_parts(spark, monkeypatch):
    docs = odd_documents(spark)
    model = train_language_model(docs)
    texts = pa.array([r.text for r in docs.collect()])
    whole = model.judge(texts)
    monkeypatch.setattr("rillet.llm.languages.SLICE_BYTES", 1000)
    for a, b in zip(whole, model.judge(texts)):
        assert np.allclose(a, b)


def test_languages_of_odd_rows(spark):
    docs = odd_documents(spark)
    rows = identify_languages(docs, train_language_model(docs)).collect()
    assert len(rows) == 13
    for r in rows:
        lettered = r.text is not None and any(c.isalpha() for c in r.text)
        assert (r.lang_pred == "und") == (not lettered) and 0 <= r.score <= 1
        assert lettered or not r.accepted
    model = train_language_model(docs)
    assert identify_languages(empty_documents(spark), model).count() == 0


# Personal data


def spans_by_hand(text):
    """The exact patterns as plain regular expressions."""
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        found += [(m.start(), 1, m.end())] if all(int(x) <= 255 for x in m[0].split(".")) else []
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        d = [int(c) for c in m[0] if c.isdigit()][::-1]
        total = sum(d[::2]) + sum(sum(divmod(2 * x, 10)) for x in d[1::2])
        found += [(m.start(), 2, m.end())] if 14 <= len(d) <= 19 and total % 10 == 0 else []
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        found += [(m.start(), 3, m.end())] if 10 <= sum(c.isdigit() for c in m[0]) <= 15 else []
    return ",".join(f"{('email', 'ip', 'card', 'phone')[k]}:{s}:{e}" for s, k, e in sorted(found))


# Addresses and numbers here are made up for the test.
PERSONAL = [
    "a@b@c.com x@y.z.@w.v é mail me: jo.e+1@ex-ample.co.uk.", "1.2.3.4.5 300.1.1.1 12.1.2.3.4 001.02.3.255 1.2.3",
    "4111 1111 1111 1111 and 4111111111111112, 4111-1111-1111-1111-0", "+1 (846) 555-5432 +44 20 7946 0958) +12 +1-2",
    "@@a@b.c .@x.y +@1.2.3.4 a@b.c@d.e", "password=af990077cc99b99 and token = \"b99e9fe99ce99\"",
]


def test_exact_spans_by_hand(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").limit(300)
    docs = docs.union(spark.createDataFrame([(10_000 + i, t) for i, t in enumerate(PERSONAL)], docs.schema))
    for r in find_personal_data(docs, train_span_model(docs)).collect():
        base = ",".join(f"{s.kind}:{s.start}:{s.end}" for s in r.spans if s.base)
        assert base == spans_by_hand(r.text or ""), r.text[:200]
        assert [(s.start, s.end) for s in r.spans] == sorted((s.start, s.end) for s in r.spans)


def test_addresses_with_long_runs_of_zeros():
    text = "0" * 5000 + "1.2.3.255 1.2.3.256 0.0.0.0"  # made up
    assert base_spans(text) == [(0, 1, 5009), (5020, 1, 5027)]


def test_personal_data_query(spark, small):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    for r in queries.find_document_personal_data(spark, small).collect():
        base = spans_by_hand(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        assert r.n_email == base.count("email") and set(filter(None, base.split(","))) <= set(r.spans.split(","))


def test_added_spans_and_redaction(spark):
    rows = [(100 + i, f"{prose(i, 8)} password={'%015x' % (i * 7**14)} {prose(i, 4)}", "en", "a", 1) for i in range(1, 40)]
    rows += [(200, "version 123-45-6789 of the sample", "en", "a", 1), (201, "write to me@here.org now", "en", "a", 1)]
    docs = odd_documents(spark, rows)
    found = {r.doc_id: r for r in find_personal_data(docs, train_span_model(docs)).collect()}
    assert all([s.kind for s in found[d].spans] == ["secret"] for d in range(101, 140))
    assert found[200].spans == [] and found[201].redacted == "write to <email> now"
    assert found[1].redacted is None and found[6].redacted == found[6].text and not found[8].spans
    assert find_personal_data(empty_documents(spark), train_span_model(empty_documents(spark))).count() == 0


# Sharding


def test_differencing_balances():
    parts = differencing([8, 7, 6, 5, 4], 2)
    assert sorted(sum(s for s, p in zip([8, 7, 6, 5, 4], parts) if p == q) for q in (0, 1)) == [14, 16]
    sizes = [int(x) for x in np.random.default_rng(1).integers(1, 10_000, 2000)]
    totals = np.bincount(differencing(sizes, 16), sizes, 16)
    assert totals.max() - totals.min() <= 2
    assert differencing([], 4) == [] and differencing([5], 4).__len__() == 1


def test_shards(spark, odd):
    more = spark.read.parquet(f"{odd}/documents.parquet").collect()
    docs = odd_documents(spark, [(1000 + r.doc_id, r.text, r.lang, r.source, r.n_chars) for r in more])
    rows = shard_documents(docs, shards=5).collect()
    totals, slots, shard_of = defaultdict(int), defaultdict(list), {}
    for r in rows:
        assert r["size"] == len((r.text or "").encode()) + 1
        assert shard_of.setdefault(r.text or "", r.shard) == r.shard
        totals[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert len(rows) == len(more) + 13 and len(totals) == 5
    assert max(totals.values()) - min(totals.values()) < 0.001 * sum(totals.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shard_documents(empty_documents(spark)).count() == 0


def test_tokenizers_come_from_the_environment():
    assert os.path.isfile(BPE)
