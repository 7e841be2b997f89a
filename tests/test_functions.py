"""Column functions: tokens, payment validation and name keys."""

from __future__ import annotations

import string

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rillet.functions.names import merchant_key, simple_lower, simple_upper
from rillet.functions.tokens import tokens
from rillet.session import ensure_settings
from rillet.sources.messages import classify_messages, parse_messages, payments_once
from rillet.sources.tables import read_table

WHITESPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0        　"
TEXT = st.text(alphabet=st.sampled_from(list(WHITESPACE) + list(string.ascii_letters + ",.-()'é") + ["́", "Ж"]),
               max_size=40)


@settings(max_examples=25, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=20))
def test_tokens_equal_python_split(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i INT, line STRING")
    got = {r.i: list(r.t) for r in df.select("i", tokens(F.col("line")).alias("t")).collect()}
    assert got == {i: s.split() for i, s in enumerate(lines)}


def test_null_and_blank_lines_have_no_tokens(spark):
    df = spark.createDataFrame([(None,), ("",), (" \t　",)], "line STRING")
    assert [list(r.t) for r in df.select(tokens(F.col("line")).alias("t")).collect()] == [[], [], []]


def _messages(spark, values):
    rows = [(b"k", v.encode("utf-8") if isinstance(v, str) else v, "payments", 0, i, None, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows, "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, timestampType INT"
    )


GOOD = '{"transaction_id": "TXN_1", "user_id": "U", "amount": 12.50, "currency": "EUR", "merchant": "M", "transaction_time": "2026-10-01 10:00:00"}'


def test_validation_rules_on_odd_records(spark):
    # made-up payment messages, one rule broken per record
    values = [
        GOOD,
        GOOD.replace("12.50", '"12.50"'),
        GOOD.replace("12.50", "12.505"),
        GOOD.replace("12.50", "300.01"),
        GOOD.replace("12.50", "0.99"),
        GOOD.replace("12.50", "300"),
        GOOD.replace('"EUR"', '"eur"'),
        GOOD.replace('"EUR"', "null"),
        GOOD.replace("2026-10-01 10:00:00", "2026-02-30 10:00:00"),
        GOOD.replace("2026-10-01 10:00:00", "2026-10-01T10:00:00Z"),
        GOOD.replace('"M"', '""'),
        GOOD.replace('"U"', "7"),
        GOOD.replace(', "merchant": "M"', ""),
        GOOD[:40],
        "[1, 2]",
        None,
        b"\xff\xfe{}",
        GOOD.replace("}", ', "note": "' + "x" * 5000 + '"}'),
        GOOD.replace('"M"', '"  Café Ünï  "'),
    ]
    got = [r.reason for r in classify_messages(_messages(spark, values)).orderBy("offset").collect()]
    valid = [i for i, reason in enumerate(got) if reason is None]
    assert valid == [0, 5, 17, 18]


def test_value_must_be_one_json_object(spark):
    ensure_settings(spark)
    # made-up payment messages: text around the object, repeated fields, many decimals
    after = [GOOD + tail for tail in (" x", GOOD, "]", "] }", ",1]}", "}", " \n")]
    repeated = GOOD.replace("}", ', "note": 1, "note": 2}')
    decimals = [GOOD.replace("12.50", n) for n in ("12.5000000000000000000001", "12.5000000000000000000000", "1.25e1")]
    rows = parse_messages(_messages(spark, [*after, repeated, *decimals])).orderBy("offset").collect()
    assert [r.parsed for r in rows] == [False] * 6 + [True] * 5
    assert all(r.transaction_id is None and r.amount is None for r in rows[:6])
    assert [r.amount is None for r in rows[6:]] == [False, False, True, False, False]


def test_code_of_the_checks_is_small_enough_to_be_compiled(spark, small):
    """The JVM leaves methods of more than 8,000 bytes to its interpreter."""
    records = classify_messages(read_table(spark, small, "payment_messages"))
    code = records._jdf.queryExecution().debug().codegenToSeq()
    sizes = [code.apply(i)._3().maxMethodCodeSize() for i in range(code.length())]
    assert sizes and max(sizes) < 8000


def test_parse_keeps_every_record(spark):
    values = [GOOD, GOOD.replace("12.50", "12.505"), "[1]", None, "{bad"]
    rows = parse_messages(_messages(spark, values)).orderBy("offset").collect()
    assert [r.parsed for r in rows] == [True, True, False, False, False]
    assert rows[1].amount is None and rows[1].transaction_id == "TXN_1"


def test_payments_once_keeps_lowest_position(spark):
    base = _messages(spark, [GOOD, GOOD, GOOD])
    shuffled = base.withColumn("partition", F.when(F.col("offset") == 0, 3).otherwise(1))
    p = payments_once(shuffled).collect()
    assert len(p) == 1 and (p[0].partition, p[0].offset) == (1, 1)


def test_simple_case_mapping(spark):
    df = spark.createDataFrame([("Straße İstanbul ǅ",)], "s STRING")
    r = df.select(simple_upper(F.col("s")).alias("u"), simple_lower(F.col("s")).alias("l")).first()
    assert r.u == "STRAßE İSTANBUL Ǆ"
    assert r.l == "straße istanbul ǆ"
    greek = spark.createDataFrame([("ᾀ ᾳ ῷ ᾈ",)], "s STRING").select(simple_upper(F.col("s"))).first()[0]
    assert greek == "ᾈ ᾼ ῷ ᾈ"


def test_merchant_key():
    assert merchant_key("  Café\t  Ünï ") == merchant_key("CAFÉ ünï")
    assert merchant_key(None) is None
