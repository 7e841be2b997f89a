"""URL filter, collocations and spelling variants against plain versions.  All texts and URLs are made up."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from cases import empty_documents, odd_documents, prose
from pyspark.sql import functions as F

from rillet.llm.collocations import collocations
from rillet.llm.spelling import count_latin_words, spelling_variants
from rillet.llm.url_filter import Rule, count_words, judge_urls, split_name


def plain_collocations(docs, least, top):
    """The definition, word for word."""
    counts, totals = Counter(), Counter()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 6):
                counts.update((lang, tuple(words[i : i + size])) for i in range(len(words) - size + 1))
    candidates = {k: n for k, n in counts.items() if len(k[1]) > 1 and n >= least}
    dropped = set()
    for (lang, phrase), n in candidates.items():
        for size in range(2, len(phrase)):
            for i in range(len(phrase) - size + 1):
                inner = (lang, phrase[i : i + size])
                if 100 * n >= 100 * counts[inner]:
                    dropped.add(inner)
    rows = {}
    for (lang, phrase), a in candidates.items():
        if (lang, phrase) in dropped:
            continue
        options = []
        for k in range(1, len(phrase)):
            left, right = counts[lang, phrase[:k]], counts[lang, phrase[k:]]
            options.append((1000 * a * totals[lang] // (left * right), k, left, right))
        score, _, left, right = min(options)
        rows.setdefault(lang, []).append((-score, -a, " ".join(phrase).encode(), left, right))
    return {
        (lang, i + 1, p.decode(), -a, left, right, totals[lang], -score)
        for lang, found in rows.items() for i, (score, a, p, left, right) in enumerate(sorted(found)[:top])
    }


def test_collocations_equal_the_plain_count(spark):
    draw = random.Random(1)
    texts = []
    passage = " ".join(draw.choice("abcdefgh") for _ in range(300))
    for i in range(60):
        words = [draw.choice(["a", "b", "c", "New", "york", "é", "of", "the"]) for _ in range(draw.randint(0, 120))]
        text = "".join(w + draw.choice([" ", "  ", "\t", ", ", ".\n", " ", " ", " "]) for w in words)
        texts.append((text + (passage if i % 3 == 0 else ""), draw.choice(["en", "de", None])))
    texts += [(None, "en"), ("", None), ("a " * 5000, "fr"), (" . ", "fr")]
    docs = odd_documents(spark).limit(0).select("text", "lang").union(spark.createDataFrame(texts, "text string, lang string"))
    for least, top in ((5, 10_000), (20, 7)):
        found = {tuple(r) for r in collocations(docs.repartition(5), least, top).collect()}
        assert found == plain_collocations(texts, least, top)


def test_collocations_of_odd_documents(spark):
    assert collocations(empty_documents(spark)).collect() == []
    docs = odd_documents(spark)
    texts = [(r.text, r.lang) for r in docs.collect()]
    assert {tuple(r) for r in collocations(docs, 2).collect()} == plain_collocations(texts, 2, 2000)


def plain_variants(counts, times=5):
    """Every word against all words that one edit gives."""
    letters = sorted(set("".join(counts)))
    near, rows = {}, {}
    for w in counts:
        edits = {w[:i] + w[i + 1 :] for i in range(len(w))}
        edits |= {w[:i] + x + w[i + 1 :] for i in range(len(w)) for x in letters}
        edits |= {w[:i] + x + w[i:] for i in range(len(w) + 1) for x in letters}
        near[w] = sorted((-counts[v], v) for v in edits if v in counts and v != w)
    form = {w: v[0][1] for w, v in near.items() if v and -v[0][0] >= times * counts[w]}
    for w in counts:
        root = w
        while root in form:
            root = form[root]
        rows[w] = (w, form.get(w), root, counts[w], len(near[w]), counts.get(form.get(w)))
    return set(rows.values())


def test_variants_equal_all_edits(spark):
    draw = random.Random(2)
    counts = {"".join(draw.choice("aabcß") for _ in range(draw.randint(1, 6))): draw.choice([1, 1, 2, 5, 5, 26, 130, 700]) for _ in range(900)}
    counts |= {"aaaa": 3, "aaaaa": 3, "aaaaaa": 20}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert {tuple(r) for r in spelling_variants(words).collect()} == plain_variants(counts)
    odd = spark.createDataFrame([(None, 1), ("", 2), ("ab", 1), ("ab", 1), ("abc", 9)], "word string, n long")
    assert {tuple(r) for r in spelling_variants(odd, 4).collect()} == {("ab", "abc", "abc", 2, 1, 9), ("abc", None, "abc", 9, 1, None)}


def test_words_of_documents(spark):
    rows = [(100 + i, "Straßen ÉCOLES, " + prose(i % 3, 300).replace(" ", " xy") + "\u00d7abcdef123abcdefg", "en", "a", 1) for i in range(30)]
    docs = odd_documents(spark, rows)
    counts = Counter()
    for r in docs.collect():
        for run in re.findall("[A-Za-z\u00C0-\u00FF]+", r.text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if r.doc_id is None else r.doc_id}:{run}".encode())
            counts[run[: h % len(run)] + run[h % len(run) + 1 :] if h % 7 == 0 else run] += 1
    wanted = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 2}
    found = count_latin_words(docs, 6, 2, one_in=7)
    assert {r.word: r.n for r in found.collect()} == wanted
    assert spelling_variants(count_latin_words(empty_documents(spark))).collect() == []


def test_names_are_split_into_their_likeliest_words():
    counts = {"cheap": 50, "pills": 20, "the": 900, "rapist": 1, "therapist": 30, "pill": 9}
    assert split_name("cheappills", counts, 1000) == ["cheap", "pills"]
    assert split_name("therapist", counts, 1000) == ["therapist"]
    assert split_name("qqqcheap", counts, 1000) == ["qqq", "cheap"]
    assert split_name("", counts, 1000) == []


def test_urls_are_judged_by_rules_then_words(spark):
    urls = [f"https://www.{name}.example.com/en/{i}" for i in range(40) for name in ("goodnews", "riverfish", "gardentalk")]
    urls += [f"http://{name}.example.net/en/{i}?x=casino" for i in range(6) for name in ("luckycasino", "lucky-poker", "cheappills")]
    odd = [None, "", "no scheme", "x://", "HTTP://A.B.ORG?q", "http://b.org/es/1#x", "http://forb.org/", "http://lucky.example.net/a\n/b", "http://" + "a" * 3000 + "/"]
    rows = [(i, u, "<p>lucky cheap garden talk river fish good news</p>", "kept") for i, u in enumerate([*urls, *odd, odd[5]])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    rules = [Rule("allow", "org", "/"), Rule("block", "b.org", "/es/"), Rule("block", "a.b.org", "/")]
    judged = judge_urls(pages, count_words(pages), rules).collect()
    assert len(judged) == len(rows)
    by_url = {r.url: r for r in judged}
    for url in urls:
        name = re.search("casino|poker|pills", url.split("?")[0])
        assert by_url[url].verdict == ("block" if name else "allow"), url
    assert by_url[urls[-1]].host_words == ["cheap", "pills", "example", "net"]
    seen = {u: (by_url[u].host, by_url[u].path, by_url[u].rule) for u in odd}
    assert seen[None] == seen[""] == seen["no scheme"] == seen["x://"] == ("", "", None)
    assert seen["HTTP://A.B.ORG?q"] == ("a.b.org", "", None)
    assert seen["http://b.org/es/1#x"] == ("b.org", "/es/1", "b.org/es/") and by_url["http://b.org/es/1#x"].verdict == "block"
    assert seen["http://forb.org/"] == ("forb.org", "/", "org/") and by_url["http://forb.org/"].verdict == "allow"
    # "lucky" is known from the company it keeps.
    assert by_url["http://lucky.example.net/a\n/b"].path == "/a\n/b" and by_url["http://lucky.example.net/a\n/b"].score > by_url[urls[0]].score


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert judge_urls(pages, count_words(pages)).collect() == []
    nothing = spark.createDataFrame([(1, None, None)], "page_id long, url string, html string")
    assert [r.verdict for r in judge_urls(nothing, count_words(nothing)).collect()] == ["allow"]
