"""Column expressions that parse and validate payment message values.

A message value is UTF-8 JSON text of one payment.  It is parsed once into
Spark's VARIANT type, which keeps each JSON value's own type: a quoted
amount stays a string, an unquoted one a number, and the decimal scale of a
number is kept (after dropping trailing zeros).  That lets the validity
rules run as native expressions inside whole-stage code generation, with no
Python in the hot path.

A valid payment has non-empty string ``transaction_id``, ``user_id`` and
``merchant``; a JSON number ``amount`` from 1 to 300 with at most two
decimals; ``currency`` exactly EUR, USD, GBP or JPY; and a string
``transaction_time`` exactly in ``yyyy-MM-dd HH:mm:ss`` form naming a real
UTC time.  Other fields (such as a long ``note``) are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The currencies a payment may be made in.
CURRENCIES = ("EUR", "USD", "GBP", "JPY")
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
TIME_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
NUMBER_TYPE_PATTERN = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"
# The same without decimals of more than two places (trailing zeros do not count).
AMOUNT_TYPE_PATTERN = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,[0-2]\))$"


def _seal(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def sealed_json(text: Column) -> Column:
    """``[text, seal]`` as a VARIANT, NULL unless ``text`` is UTF-8 and opens with JSON.

    Spark's parser ignores whatever follows the first JSON value.  Here the
    text's own hash follows it in an array: it is the second element only
    where the text is exactly one value (:func:`is_whole`).
    """
    return F.when(F.is_valid_utf8(text), F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), _seal(text), F.lit("]"))))


def is_whole(sealed: Column, text: Column) -> Column:
    """Whether nothing but white space follows the JSON value in ``text``."""
    return F.coalesce(F.try_variant_get(sealed, "$[1]", "string") == _seal(text), F.lit(False))


def with_json(df, text: str, name: str):
    """``df`` with the JSON value of column ``text`` as VARIANT column
    ``name``, NULL unless the text is exactly one JSON value."""
    sealed = with_parsed(df, sealed_json(F.col(text)), "_sealed")
    value = F.when(is_whole(F.col("_sealed"), F.col(text)), F.variant_get("_sealed", "$[0]", "variant"))
    return with_parsed(sealed, value, name).drop("_sealed")


def with_parsed(df, expr: Column, name: str):
    """``df`` with ``expr`` evaluated once per row into column ``name``.

    Catalyst inlines a projected expression into every expression that
    reads it, so a JSON document read by a dozen validity checks would be
    parsed a dozen times.  A generator is a boundary the optimizer does not
    inline across: exploding a one-element array yields the same rows with
    the value computed once.  A generator evaluates parts that its argument
    repeats again and again, so a projection below it computes the value.
    """
    return df.select("*", expr.alias("_once")).select("*", F.explode(F.array("_once")).alias(name)).drop("_once")


def _field_type(sealed: Column, name: str) -> Column:
    return F.schema_of_variant(F.variant_get(sealed, f"$[0].{name}", "variant"))


def string_field(sealed: Column, whole: Column, name: str) -> Column:
    """The field when it is a JSON string, else NULL (no conversion)."""
    is_string = _field_type(sealed, name) == "STRING"
    return F.when(is_string & whole, F.try_variant_get(sealed, f"$[0].{name}", "string"))


def exact_amount(sealed: Column, whole: Column, name: str = "amount") -> Column:
    """The field as DECIMAL(10,2) when it is a JSON number that fits exactly.

    A number of more than 38 digits or with an exponent counts as the double
    nearest to it.
    """
    two = F.try_variant_get(sealed, f"$[0].{name}", "decimal(10,2)")
    wide = F.try_variant_get(sealed, f"$[0].{name}", "decimal(38,18)")
    is_number = F.regexp_like(_field_type(sealed, name), F.lit(AMOUNT_TYPE_PATTERN))
    return F.when(is_number & (wide == two) & whole, two)


def event_time(text: Column) -> Column:
    """TIMESTAMP of text exactly in ``yyyy-MM-dd HH:mm:ss`` form, else NULL."""
    return F.when(
        F.regexp_like(text, F.lit(TIME_TEXT_PATTERN)),
        F.try_to_timestamp(text, F.lit(TIME_FORMAT)),
    )


def typed_payment(value: Column) -> Column:
    """Every field of a message value extracted once, as one struct.

    ``parsed`` tells whether the value is UTF-8 JSON of one object and
    nothing else.  Each field is NULL when
    absent or of another JSON type; ``amount`` is the DECIMAL(10,2) of a
    JSON number that fits exactly; ``time_text`` is the raw time string.
    """
    text = value.cast("string")
    sealed = sealed_json(text)
    # Joined by AND rather than nested in a condition, the shared parse is evaluated once per row.
    whole = is_whole(sealed, text) & F.regexp_like(text, F.lit(r"^[ \t\n\r]*\{"))
    return F.struct(
        F.coalesce(whole, F.lit(False)).alias("parsed"),
        string_field(sealed, whole, "transaction_id").alias("transaction_id"),
        string_field(sealed, whole, "user_id").alias("user_id"),
        exact_amount(sealed, whole).alias("amount"),
        string_field(sealed, whole, "currency").alias("currency"),
        string_field(sealed, whole, "merchant").alias("merchant"),
        string_field(sealed, whole, "transaction_time").alias("time_text"),
    )


def reject_reason(t: Column, value: Column, transaction_time: Column) -> Column:
    """Name of the first failed validity check, NULL for a valid payment.

    ``t`` is the struct of :func:`typed_payment`; ``transaction_time`` the
    parsed time.  The checks run in the order of the payment's fields.
    """
    def empty(name: str) -> Column:
        return F.coalesce(F.length(t[name]), F.lit(0)) == 0

    return (
        F.when(value.isNull(), F.lit("null value"))
        .when(~F.is_valid_utf8(value.cast("string")), F.lit("not utf-8"))
        .when(~t["parsed"], F.lit("not a json object"))
        .when(empty("transaction_id"), F.lit("bad transaction_id"))
        .when(empty("user_id"), F.lit("bad user_id"))
        .when(empty("merchant"), F.lit("bad merchant"))
        .when(t["amount"].isNull(), F.lit("amount not an exact two-decimal number"))
        .when((t["amount"] < 1) | (t["amount"] > 300), F.lit("amount out of range"))
        .when(~F.coalesce(t["currency"].isin(*CURRENCIES), F.lit(False)), F.lit("bad currency"))
        .when(transaction_time.isNull(), F.lit("bad transaction_time"))
    )


def repaired_payment(value: Column) -> Column:
    """The struct of :func:`typed_payment` with repairs whose meaning is clear.

    An amount sent as a string of digits becomes that number, the currency
    becomes upper case, and a time with ``T`` and ``Z`` gets the usual form.
    """
    t, text = typed_payment(value), value.cast("string")
    quoted = string_field(sealed_json(text), t["parsed"], "amount")
    exact = F.when(F.regexp_like(quoted, F.lit(r"^[0-9]+(\.[0-9]+)?$")), quoted.try_cast("decimal(38,18)"))
    amount = F.when(exact == exact.try_cast("decimal(10,2)"), exact.try_cast("decimal(10,2)"))
    time = F.regexp_replace(t["time_text"], r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2})Z$", "$1 $2")
    return F.struct(
        t["parsed"].alias("parsed"), t["transaction_id"].alias("transaction_id"), t["user_id"].alias("user_id"),
        F.coalesce(t["amount"], amount).alias("amount"), F.upper(t["currency"]).alias("currency"),
        t["merchant"].alias("merchant"), time.alias("time_text"),
    )
