"""Batch reports over the payment topic.

Most reports start from P, the valid payments kept once per transaction id
(:func:`rillet.sources.messages.payments_once`).  Merchants are matched by
name: a payment's merchant text trimmed of white space and lower-cased must
equal a merchant's name under the same rule.  The merchant list is a small
dimension; it is broadcast only after a count proves it small.

Per-user measures avoid windows keyed by user alone, because one user may
send a large share of all payments: group statistics are aggregated and
joined back (adaptive execution splits a skewed join partition), ranks come
from amount histograms, and ordered neighbours and moving sums are computed
in time chunks (see :mod:`rillet.operators.running`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.functions.names import name_key, simple_lower, simple_upper
from rillet.functions.payments import event_time, typed_payment, with_parsed
from rillet.operators.joins import asof_join, bounded_broadcast
from rillet.operators.ranking import exact_percentiles, rank_family
from rillet.operators.running import moving_range_sum, neighbours
from rillet.sinks.topics import as_records, read_records, write_records
from rillet.sources.messages import (
    PAYMENT_FIELDS,
    parse_messages,
    payments_once,
    valid_positions,
)
from rillet.session import scratch_path, ship_library
from rillet.sources.tables import read_table, spread

MONEY = "decimal(20,2)"

# Amount bands of the band report: name, lower bound (inclusive), upper
# bound (exclusive).
AMOUNT_BANDS = [("small", 1, 10), ("medium", 10, 50), ("large", 50, 100), ("huge", 100, 1000)]


def payments(spark: SparkSession, folder: str, *fields: str) -> DataFrame:
    """P: valid payments once per transaction id, with the named fields (all by default)."""
    return payments_once(spread(read_table(spark, folder, "payment_messages")), fields)


def merchants(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "merchants")


def match_merchants(p: DataFrame, merchant_list: DataFrame, how: str = "left") -> DataFrame:
    """Adds merchant_id, merchant_name, category and country_code by name key."""
    dim = bounded_broadcast(
        merchant_list.select(
            name_key(F.col("merchant_name")).alias("_name_key"),
            "merchant_id",
            "merchant_name",
            "category",
            "country_code",
        )
    )
    return p.withColumn("_name_key", name_key(F.col("merchant"))).join(
        dim, "_name_key", how
    ).drop("_name_key")


def parse_payment_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every topic record as a typed row of its JSON payload."""
    return parse_messages(spread(read_table(spark, folder, "payment_messages")))


def payment_totals_by_merchant_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Measures per (merchant, currency) with at least 10 payments."""
    p = match_merchants(payments(spark, folder, "merchant", "user_id", "amount", "currency"), merchants(spark, folder))
    return (
        p.groupBy("merchant_id", "currency")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.sum("amount").cast(MONEY).alias("total"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            F.min_by("user_id", F.struct(-F.col("amount"), F.col("transaction_id"))).alias(
                "top_payer"
            ),
            F.count_if(F.col("amount") > 100).alias("big_payments"),
        )
        .where(F.col("payments") >= 10)
        .select(
            "merchant_id",
            "currency",
            "payments",
            "total",
            F.round(F.col("total") / F.col("payments"), 4).cast("decimal(14,4)").alias("avg_amount"),
            "min_amount",
            "max_amount",
            "top_payer",
            "big_payments",
        )
    )


def filter_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Range, set and pattern filters with three-valued logic."""
    p = payments(spark, folder, "user_id", "amount", "currency", "merchant")
    return p.where(
        F.col("amount").between(50, 150)
        & F.col("currency").isin("EUR", "GBP")
        & F.col("merchant").contains("Café")
    ).select("transaction_id", "user_id", "amount", "currency", "merchant")


def payments_above_user_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Payments above their user's mean in the same currency.

    The means are one aggregate of the payments, joined back once.  The
    comparison uses the exact sum and count, never the rounded mean.
    """
    p = payments(spark, folder, "user_id", "currency", "amount")
    means = p.groupBy("user_id", "currency").agg(F.sum("amount").alias("s"), F.count(F.lit(1)).alias("n"))
    return p.join(means, ["user_id", "currency"]).where(F.col("amount") * F.col("n") > F.col("s")).select(
        "transaction_id", "user_id", "currency", "amount",
        F.round(F.col("s") / F.col("n"), 6).cast("decimal(16,6)").alias("user_mean"),
    )


def payments_with_merchants(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join of payments with their merchant."""
    p = match_merchants(payments(spark, folder, "merchant", "amount", "currency"), merchants(spark, folder), "inner")
    return p.select("transaction_id", "merchant_id", "category", "country_code", "amount", "currency")


def merchants_without_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Merchants no payment in P matched, by an anti-join on the name key."""
    paid = payments(spark, folder, "merchant").select(name_key(F.col("merchant")).alias("_name_key")).distinct()
    m = merchants(spark, folder).withColumn("_name_key", name_key(F.col("merchant_name")))
    return m.join(paid, "_name_key", "left_anti").select("merchant_id", "merchant_name", "category")


def merchant_payment_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Full outer comparison of merchants and payment merchant texts."""
    seen = (
        payments(spark, folder, "merchant")
        .groupBy(name_key(F.col("merchant")).alias("name_key"))
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.count_distinct("merchant").alias("spellings"),
        )
    )
    m = merchants(spark, folder).select(
        "merchant_id", "merchant_name", name_key(F.col("merchant_name")).alias("name_key")
    )
    return m.join(seen, "name_key", "full").select(
        "merchant_id",
        "merchant_name",
        "name_key",
        F.coalesce("payments", F.lit(0)).alias("payments"),
        F.coalesce("spellings", F.lit(0)).alias("spellings"),
    )


def payment_amount_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Range join of payments into amount bands, totalled per band and currency."""
    bands = F.broadcast(
        spark.createDataFrame(AMOUNT_BANDS, "band STRING, low INT, high INT")
    )
    p = payments(spark, folder)
    return (
        p.join(bands, (p.amount >= bands.low) & (p.amount < bands.high))
        .groupBy("band", "currency")
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast(MONEY).alias("total"))
    )


def payment_last_app_event(spark: SparkSession, folder: str) -> DataFrame:
    """As-of join: the user's latest app event at or before each payment."""
    p = payments(spark, folder, "user_id", "transaction_time").select("transaction_id", "user_id", "transaction_time")
    events = read_table(spark, folder, "app_events").select(
        "event_id", "user_id", "event_type", "event_ts"
    ).dropDuplicates(["event_id"])
    return asof_join(
        p,
        events,
        by=["user_id"],
        left_time="transaction_time",
        right_time="event_ts",
        right_tiebreak="event_id",
        right_columns=["event_id", "event_type", "event_ts"],
    )


def distinct_payers_per_merchant(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct payers, currencies and payer-days per merchant."""
    p = match_merchants(payments(spark, folder, "merchant", "user_id", "currency", "transaction_time"), merchants(spark, folder))
    return p.groupBy("merchant_id").agg(
        F.count_distinct("user_id").alias("payers"),
        F.count_distinct("currency").alias("currencies"),
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("user_id", F.to_date("transaction_time")).alias("payer_days"),
    )


def payment_rollup_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and totals over the cube of (currency, category)."""
    p = match_merchants(payments(spark, folder, "merchant", "currency", "amount"), merchants(spark, folder))
    return p.cube("currency", "category").agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount").cast(MONEY).alias("total"),
    )


def payment_amount_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Variance, deviation, exact median and 95th percentile, and the
    correlation of amount with hour of day, per currency."""
    p = payments(spark, folder, "currency", "amount", "transaction_time")
    moments = p.groupBy("currency").agg(
        F.count(F.lit(1)).alias("payments"),
        F.avg(F.col("amount").cast("double")).alias("mean_amount"),
        F.var_samp(F.col("amount").cast("double")).alias("var_amount"),
        F.stddev_samp(F.col("amount").cast("double")).alias("stddev_amount"),
        F.corr(F.col("amount").cast("double"), F.hour("transaction_time").cast("double")).alias(
            "corr_hour"
        ),
    )
    pct = exact_percentiles(p, ["currency"], "amount", {"median_amount": 0.5, "p95_amount": 0.95})
    return moments.join(pct, "currency").select(
        "currency",
        "payments",
        "mean_amount",
        F.when(F.col("payments") > 1, F.col("var_amount")).alias("var_amount"),
        F.when(F.col("payments") > 1, F.col("stddev_amount")).alias("stddev_amount"),
        "median_amount",
        "p95_amount",
        F.when(F.isnan("corr_hour"), None).otherwise(F.col("corr_hour")).alias("corr_hour"),
    )


def approx_distinct_payers(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct payers per merchant (1% error)."""
    p = match_merchants(payments(spark, folder, "merchant", "user_id"), merchants(spark, folder))
    return p.groupBy("merchant_id").agg(
        F.approx_count_distinct("user_id", rsd=0.01).cast("double").alias("approx_payers")
    )


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of amount per currency."""
    p = payments(spark, folder, "currency", "amount")
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], 10000)
    return p.groupBy("currency").agg(F.count(F.lit(1)).alias("payments"), q.alias("_q")).select(
        "currency",
        "payments",
        F.col("_q")[0].cast("decimal(10,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(10,2)").alias("p90"),
        F.col("_q")[2].cast("decimal(10,2)").alias("p99"),
    )


def rank_payments_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Every ranking function over each user's payments by amount."""
    p = payments(spark, folder, "user_id", "amount").select("transaction_id", "user_id", "amount")
    return rank_family(p, ["user_id"], "amount", "transaction_id")


def time_between_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Previous and next payment of the same user, and the gap between."""
    p = payments(spark, folder, "user_id", "transaction_time", "amount").select("transaction_id", "user_id", "transaction_time", "amount")
    n = neighbours(
        p,
        ["user_id"],
        chunk=F.date_trunc("hour", "transaction_time"),
        order=[F.col("transaction_time"), F.col("transaction_id")],
        columns=["transaction_id", "transaction_time", "amount"],
    )
    gap = F.unix_seconds(F.col("transaction_time")) - F.unix_seconds(F.col("prev_transaction_time"))
    return n.select(
        "transaction_id",
        "user_id",
        "prev_transaction_id",
        F.col("prev_transaction_time").alias("prev_time"),
        gap.cast("bigint").alias("gap_seconds"),
        F.col("next_amount"),
        F.col("first_amount"),
        "nth",
    )


def moving_spend_24h(spark: SparkSession, folder: str) -> DataFrame:
    """Spend and count per user and currency over the 24 hours up to each payment."""
    p = payments(spark, folder, "user_id", "currency", "amount", "transaction_time").select("transaction_id", "user_id", "currency", "amount", "transaction_time")
    m = moving_range_sum(
        p, ["user_id", "currency"], "transaction_time", 86_400, F.col("amount"), "spend_24h", "count_24h"
    )
    return m.select(
        "transaction_id",
        "user_id",
        "currency",
        F.col("spend_24h").cast(MONEY).alias("spend_24h"),
        F.col("count_24h").cast("bigint").alias("count_24h"),
    )


def largest_payments_page(spark: SparkSession, folder: str) -> DataFrame:
    """Positions 101 to 150 of euro payments by amount, largest first."""
    page = (
        payments(spark, folder, "currency", "user_id", "amount")
        .where(F.col("currency") == "EUR")
        .select("transaction_id", "user_id", "amount")
        .orderBy(F.col("amount").desc(), F.col("transaction_id").asc())
        .offset(100)
        .limit(50)
    )
    w = Window.orderBy(F.col("amount").desc(), F.col("transaction_id").asc())
    return page.select(
        (F.lit(100) + F.row_number().over(w)).cast("bigint").alias("position"),
        "transaction_id",
        "user_id",
        "amount",
    )


def top_merchants_per_currency(spark: SparkSession, folder: str) -> DataFrame:
    """The three merchants with the highest total per currency."""
    p = match_merchants(payments(spark, folder, "merchant", "currency", "amount"), merchants(spark, folder), "inner")
    totals = p.groupBy("currency", "merchant_id", "merchant_name").agg(
        F.sum("amount").cast(MONEY).alias("total")
    )
    w = Window.partitionBy("currency").orderBy(F.col("total").desc(), F.col("merchant_id").asc())
    return (
        totals.select("*", F.row_number().over(w).alias("place"))
        .where(F.col("place") <= 3)
        .select("currency", F.col("place").cast("int"), "merchant_id", "merchant_name", "total")
    )


def user_currency_totals_map(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: a currency -> total map and overall counts."""
    per_currency = payments(spark, folder, "user_id", "currency", "amount").groupBy("user_id", "currency").agg(
        F.sum("amount").cast(MONEY).alias("total"), F.count(F.lit(1)).alias("n")
    )
    return (
        per_currency.groupBy("user_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("currency", "total"))).alias("totals"),
            F.sum("n").cast("bigint").alias("n_payments"),
        )
        .select(
            "user_id",
            "totals",
            "n_payments",
            F.try_element_at("totals", F.lit("EUR")).alias("eur_total"),
            F.size("totals").cast("int").alias("n_currencies"),
        )
    )


def normalize_merchant_names(spark: SparkSession, folder: str) -> DataFrame:
    """String functions over each distinct raw merchant text."""
    raw = payments(spark, folder, "merchant").groupBy(F.col("merchant").alias("raw")).agg(
        F.count(F.lit(1)).alias("payments")
    )
    trimmed = F.trim(F.col("raw"))
    t = raw.select("raw", trimmed.alias("trimmed"), "payments")
    return t.select(
        "raw",
        "trimmed",
        simple_upper(F.col("trimmed")).alias("upper_name"),
        simple_lower(F.col("trimmed")).alias("lower_name"),
        F.char_length("trimmed").cast("int").alias("n_chars"),
        F.lpad("trimmed", 40, ".").alias("padded"),
        F.substring_index("trimmed", " ", 1).alias("first_word"),
        F.regexp_replace("trimmed", F.lit("[^\\x00-\\x7F]"), F.lit("?")).alias("ascii_only"),
        "payments",
    )


def payment_time_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Date and time parts of each payment's time, in UTC."""
    p = payments(spark, folder, "transaction_time", "record_timestamp")
    t = F.col("transaction_time")
    delay_micros = F.unix_micros("record_timestamp") - F.unix_micros("transaction_time")
    return p.select(
        "transaction_id",
        F.to_date(t).alias("pay_date"),
        F.hour(t).cast("int").alias("pay_hour"),
        F.extract(F.lit("DAYOFWEEK_ISO"), t).cast("int").alias("iso_weekday"),
        F.weekofyear(t).cast("int").alias("iso_week"),
        F.date_trunc("week", t).alias("week_start"),
        F.datediff(F.to_date(t), F.lit("2026-10-01").cast("date")).cast("int").alias("day_index"),
        (t + F.expr("INTERVAL 30 DAYS")).alias("due_time"),
        # integral division truncates toward zero
        (delay_micros.cast("long") / F.lit(1_000_000)).cast("long").alias("delay_seconds"),
    )


def amount_rounding(spark: SparkSession, folder: str) -> DataFrame:
    """Minor units, rounding modes, exact tax, logarithm and safe division."""
    p = payments(spark, folder, "user_id", "currency", "amount")
    totals = p.groupBy("user_id", "currency").agg(F.sum("amount").alias("_user_total"))
    a = F.col("amount")
    return p.join(totals, ["user_id", "currency"]).select(
        "transaction_id",
        (a * 100).cast("bigint").alias("cents"),
        F.floor(a).cast("bigint").alias("floor_units"),
        F.round(a, 0).cast("bigint").alias("round_units"),
        F.round(a * F.lit(0.2).cast("decimal(1,1)"), 2).cast("decimal(10,2)").alias("tax"),
        F.log10(a.cast("double")).alias("log10_amount"),
        F.try_divide(a, F.col("_user_total")).cast("double").alias("share_of_user"),
    )


def users_in_events_or_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Set union of app users and payers."""
    events = read_table(spark, folder, "app_events").select("user_id")
    payers = payments(spark, folder, "user_id").select("user_id")
    return events.union(payers).distinct()


def users_in_events_and_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Set intersection of app users and payers."""
    events = read_table(spark, folder, "app_events").select("user_id")
    payers = payments(spark, folder, "user_id").select("user_id")
    return events.intersect(payers)


def event_users_except_payers_bag(spark: SparkSession, folder: str) -> DataFrame:
    """Bag difference of users' distinct app events minus their payments.

    Counting both sides per user gives the multiplicity of each user in the
    bag difference without replicating rows.
    """
    events = (
        read_table(spark, folder, "app_events")
        .select("event_id", "user_id")
        .dropDuplicates(["event_id"])
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("a"))
    )
    paid = payments(spark, folder, "user_id").groupBy("user_id").agg(F.count(F.lit(1)).alias("p"))
    return (
        events.join(paid, "user_id", "left")
        .select("user_id", (F.col("a") - F.coalesce(F.col("p"), F.lit(0))).alias("remaining"))
        .where(F.col("remaining") > 0)
    )


def user_spend_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One profile row per paying user."""
    p = payments(spark, folder, "user_id", "currency", "amount", "transaction_time", "record_timestamp")
    late = (F.unix_micros("record_timestamp") - F.unix_micros("transaction_time")) > 3_600_000_000

    def total_in(cur: str):
        return F.sum(F.when(F.col("currency") == cur, F.col("amount"))).cast(MONEY)

    return p.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sort_array(F.collect_set("currency")).alias("currencies"),
        F.min("transaction_time").alias("first_time"),
        F.max("transaction_time").alias("last_time"),
        F.count_distinct(F.to_date("transaction_time")).alias("active_days"),
        total_in("EUR").alias("eur_total"),
        total_in("USD").alias("usd_total"),
        total_in("GBP").alias("gbp_total"),
        total_in("JPY").alias("jpy_total"),
        (F.count_if(late) / F.count(F.lit(1))).cast("double").alias("late_share"),
    )


def payment_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per transaction day: payments more than an hour late and the worst delay."""
    p = payments(spark, folder, "transaction_time", "record_timestamp", "amount")
    delay = ((F.unix_micros("record_timestamp") - F.unix_micros("transaction_time")) / F.lit(1_000_000)).cast("long")
    d = p.select(F.to_date("transaction_time").alias("pay_date"), delay.alias("delay"), "amount")
    return d.groupBy("pay_date").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(F.col("delay") > 3600).alias("late_payments"),
        (F.count_if(F.col("delay") > 3600) / F.count(F.lit(1))).cast("double").alias("late_share"),
        F.max("delay").alias("max_delay_s"),
        F.coalesce(F.sum(F.when(F.col("delay") > 3600, F.col("amount"))), F.lit(0)).cast(MONEY).alias(
            "p_late_total"
        ),
    )


def payment_duplicate_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per record day: redeliveries, producer retries and invalid records."""
    from rillet.sources.messages import classify_messages

    c = classify_messages(spread(read_table(spark, folder, "payment_messages"))).select(
        F.to_date("record_timestamp").alias("day"),
        "topic",
        "partition",
        "offset",
        (F.col("reason").isNull()).alias("valid"),
        "transaction_id",
    )
    per_position = c.groupBy("day", "topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("valid").alias("valid"),
        F.first("transaction_id").alias("transaction_id"),
    )
    per_day = per_position.groupBy("day").agg(
        F.sum("copies").alias("records"),
        F.count(F.lit(1)).alias("positions"),
        F.count_if(~F.col("valid")).alias("invalid"),
        F.count_if(F.col("valid")).alias("valid"),
        F.count_distinct(F.when(F.col("valid"), F.col("transaction_id"))).alias("transactions"),
    )
    return per_day.select(
        "day",
        F.col("records").cast("bigint"),
        "positions",
        (F.col("records") - F.col("positions")).cast("bigint").alias("redeliveries"),
        "invalid",
        "valid",
        "transactions",
        (F.col("valid") - F.col("transactions")).alias("retries"),
    )


def topic_partition_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: records, offsets, gaps, redeliveries, keys and times."""
    m = read_table(spark, folder, "payment_messages").select(
        "topic", "partition", "offset", "key", F.col("value").isNull().alias("tomb"), "timestamp"
    )
    positions = m.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("key").alias("key"),
        F.first("tomb").alias("tomb"),
        F.min("timestamp").alias("min_ts"),
        F.max("timestamp").alias("max_ts"),
    )
    per_key = (
        positions.where(F.col("key").isNotNull())
        .groupBy("topic", "partition", "key")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("topic", "partition")
        .agg(F.max("n").alias("hot"))
    )
    stats = positions.groupBy("topic", "partition").agg(
        F.sum("copies").cast("bigint").alias("records"),
        F.count(F.lit(1)).alias("distinct_offsets"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count_if(F.col("key").isNull()).alias("keyless"),
        F.count_if(F.col("tomb")).alias("tombstones"),
        F.min("min_ts").alias("min_timestamp"),
        F.max("max_ts").alias("max_timestamp"),
    )
    return stats.join(per_key, ["topic", "partition"], "left").select(
        "topic",
        "partition",
        "records",
        "distinct_offsets",
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_offsets")).alias(
            "missing_offsets"
        ),
        (F.col("records") - F.col("distinct_offsets")).alias("redelivered"),
        "keyless",
        "tombstones",
        "min_timestamp",
        "max_timestamp",
        (F.coalesce(F.col("hot"), F.lit(0)) / F.col("distinct_offsets")).cast("double").alias(
            "hot_key_share"
        ),
    )


def merchant_daily_revenue_report(p: DataFrame, merchant_list: DataFrame) -> DataFrame:
    """Daily revenue per merchant and currency with share and 7-day total."""
    m = match_merchants(p, merchant_list)
    daily = m.groupBy(
        F.to_date("transaction_time").alias("pay_date"), "merchant_id", "currency"
    ).agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount").cast(MONEY).alias("revenue"),
        F.count_distinct("user_id").alias("payers"),
    )
    day_total = Window.partitionBy("pay_date", "currency")
    last_7 = (
        Window.partitionBy("merchant_id", "currency")
        .orderBy(F.unix_date("pay_date"))
        .rangeBetween(-6, 0)
    )
    return daily.select(
        "pay_date",
        "merchant_id",
        "currency",
        "payments",
        "revenue",
        "payers",
        (F.col("revenue") / F.sum("revenue").over(day_total)).cast("double").alias("day_share"),
        F.sum("revenue").over(last_7).cast(MONEY).alias("revenue_7d"),
    )


def python_reduce_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Fold each user's payments with a Python combine function."""
    from rillet.operators.udfs import fold_per_key, payment_fold

    p = payments(spark, folder, "user_id", "amount", "transaction_time").select("user_id", "amount", "transaction_time")
    seeded = p.select(
        "user_id",
        F.lit(1).cast("bigint").alias("n"),
        F.col("amount").alias("max_amount"),
        F.col("transaction_time").alias("first_time"),
    )
    return fold_per_key(seeded, ["user_id"], payment_fold)


def python_udf_merchant_key(spark: SparkSession, folder: str) -> DataFrame:
    """Matching key of each distinct accepted merchant text, by a Python UDF."""
    from rillet.operators.udfs import merchant_key_udf

    ship_library(spark)
    raw = (
        valid_positions(spread(read_table(spark, folder, "payment_messages")))
        .where(F.col("merchant").isNotNull())
        .select(F.col("merchant").alias("raw"))
        .distinct()
    )
    return raw.select("raw", merchant_key_udf(F.col("raw")).alias("merchant_key"))


def merchants_per_category_list(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted merchant names per category, as a list and as joined text."""
    return (
        merchants(spark, folder)
        .groupBy("category")
        .agg(F.sort_array(F.collect_list("merchant_name")).alias("names"))
        .select(
            "category",
            "names",
            F.array_join("names", ", ").alias("names_text"),
            F.size("names").cast("bigint").alias("merchants"),
        )
    )


def publish_clean_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Valid payments as new topic records, the user as key and the payment as JSON, read back from the topic.

    Every transaction is published once, its texts as they were sent.
    """
    path = scratch_path(spark, "clean_payments")
    write_records(as_records(payments(spark, folder, *PAYMENT_FIELDS), "user_id", PAYMENT_FIELDS), path)
    read = with_parsed(read_records(spark, path), typed_payment(F.col("value")), "t")
    time = event_time(F.col("t.time_text")).alias("transaction_time")
    return read.select("key", "value", *[f"t.{c}" for c in PAYMENT_FIELDS[:-1]], time)
