"""How many users are active, and how many come back.

Both reports start from the distinct days of each user, so a user's number of
events does not matter; what is put in order per user is at most one row a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.sources.tables import read_table

SPANS = (1, 7, 30)


def active_days(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ``user_id`` and ``day`` (UTC) of the app events."""
    return read_table(spark, folder, "app_events").select("user_id", F.to_date("event_ts").alias("day")).distinct()


def rolling_users(active: DataFrame, spans: tuple[int, ...] = SPANS) -> DataFrame:
    """Distinct users of the last 1, 7, ... days up to each day, from distinct rows of ``user_id`` and ``day``.

    A user counts from an active day until the span has passed or the next
    active day takes over.  Adding up these steps over the days gives exact
    distinct counts with two rows per active day, whatever the span.
    """
    following = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    steps = [F.struct("day", *[F.lit(1).alias(f"s{n}") for n in spans])]
    for n in spans:
        end = F.least(F.date_add("day", n), "following").alias("day")
        steps.append(F.struct(end, *[F.lit(-1 if n == m else 0).alias(f"s{m}") for m in spans]))
    moved = active.withColumn("following", following).select(F.explode(F.array(*steps)).alias("step")).select("step.*")
    daily = moved.groupBy("day").agg(*[F.sum(f"s{n}").alias(f"s{n}") for n in spans])
    bounds = active.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = bounds.select(F.explode(F.sequence("first", "last")).alias("day"))
    # One row per calendar day is left here.
    until_now = Window.orderBy("day")
    return calendar.join(daily, "day", "left").select(
        "day", *[F.coalesce(F.sum(f"s{n}").over(until_now), F.lit(0)).alias(f"users_{n}d") for n in spans]
    )


def rolling_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Per day the distinct users of that day, of the last 7 days and of the last 30 days."""
    return rolling_users(active_days(spark, folder))


def user_retention(spark: SparkSession, folder: str) -> DataFrame:
    """For users grouped by their first day in the app, the share active on each later day up to the last one seen."""
    active = active_days(spark, folder)
    last = F.lit(active.agg(F.max("day")).first()[0]).cast("date")
    first = F.min("day").over(Window.partitionBy("user_id"))
    seen = active.select(first.alias("first_day"), "day").groupBy("first_day", "day").agg(F.count("*").alias("active_users"))
    groups = seen.where("day = first_day").select("first_day", F.col("active_users").alias("users"))
    days = groups.select("first_day", "users", F.explode(F.sequence("first_day", last)).alias("day"))
    active_users = F.coalesce("active_users", F.lit(0))
    return days.join(seen, ["first_day", "day"], "left").select(
        "first_day", F.date_diff("day", "first_day").alias("day_number"), "users", active_users.alias("active_users"),
        (active_users / F.col("users")).alias("retention"),
    )
