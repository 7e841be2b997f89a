"""Alerts for card testing: a very small payment directly followed by a large one.

Whether a payment raises an alert depends only on the same user's payments of
its own hour and the hour before.  Each micro-batch stores its payments and
works out anew the hours it touches and those that follow; of every hour the newest
version counts.  A payment therefore counts at its place in time however late
it arrives, and a batch that is repeated after a failure changes nothing.  Copies of a
transaction carry the same payment, so they lie in the same hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.session import scratch_path
from rillet.sources.messages import valid_positions
from rillet.sources.tables import read_table_stream, spread
from rillet.streaming.ordering import hour_of
from rillet.streaming.runner import foreach_batch

SMALL, LARGE = 5, 100
LIMIT_SECONDS = 3600  # at most one hour: a payment is compared with its own hour and the one before
ALERT = "hour LONG, transaction_id STRING, user_id STRING, amount DECIMAL(10,2), transaction_time TIMESTAMP, test_transaction_id STRING, test_amount DECIMAL(10,2)"


def card_testing(payments: DataFrame, small: float = SMALL, large: float = LARGE, seconds: int = LIMIT_SECONDS) -> DataFrame:
    """Payments over ``large`` whose user's payment directly before is under ``small`` and at most ``seconds`` older.

    ``payments`` has each transaction once, with its ``hour``.  A user's
    payments are put in order hour by hour, each hour behind the last payment
    of the hour before, so one user may hold any share of all payments.
    """
    if seconds > 3600:
        raise ValueError("payments more than an hour apart are not compared")
    columns = ["transaction_id", "amount", "transaction_time"]
    last = payments.groupBy("user_id", "hour").agg(F.max_by(F.struct(*columns), F.struct("transaction_time", "transaction_id")).alias("p"))
    carried = last.select("user_id", (F.col("hour") + 1).alias("hour"), "p.*", F.lit(True).alias("carried"))
    rows = payments.select("user_id", "hour", *columns, F.lit(False).alias("carried")).unionByName(carried)
    before = F.lag(F.struct(*columns)).over(Window.partitionBy("user_id", "hour").orderBy("transaction_time", "transaction_id"))
    gap = F.unix_micros("transaction_time") - F.unix_micros("before.transaction_time")
    return rows.withColumn("before", before).where(
        ~F.col("carried") & (F.col("amount") > large) & (F.col("before.amount") < small) & (gap <= seconds * 1_000_000)
    ).select(
        "hour", "transaction_id", "user_id", "amount", "transaction_time",
        F.col("before.transaction_id").alias("test_transaction_id"), F.col("before.amount").alias("test_amount"),
    )


def payment_fraud_alerts(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                         base: str | None = None) -> DataFrame:
    """Large payments that directly follow a very small one of the same user within an hour.

    Running again with the same ``base`` resumes from its checkpoint.
    """
    base = base or scratch_path(spark, "fraud_alerts")

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        kept = ["transaction_id", "partition", "offset", "user_id", "amount", "transaction_time"]
        arrived = f"{base}/payments/batch={batch_id}"
        valid_positions(spread(batch)).select(*kept, hour_of("transaction_time").alias("hour")).write.mode("overwrite").parquet(arrived)
        # One row per hour that the batch touches, and the hour after it.
        hours = session.read.parquet(arrived).select(F.explode(F.array("hour", F.col("hour") + 1)).alias("hour")).distinct()
        hours.coalesce(1).write.mode("overwrite").parquet(f"{base}/hours/batch={batch_id}")
        hours = session.read.parquet(f"{base}/hours/batch={batch_id}")
        low, high = hours.agg(F.min("hour"), F.max("hour")).first()
        if low is None:
            return
        stored = session.read.parquet(f"{base}/payments").where((F.col("batch") <= batch_id) & F.col("hour").between(low - 1, high))
        needed = hours.select(F.explode(F.array("hour", F.col("hour") - 1)).alias("hour")).distinct()
        copies = stored.join(needed, "hour", "left_semi").groupBy("transaction_id")
        once = copies.agg(F.min_by(F.struct("user_id", "amount", "transaction_time", "hour"), F.struct("partition", "offset")).alias("p"))
        found = card_testing(once.select("transaction_id", "p.*")).join(hours, "hour", "left_semi")
        found.write.mode("overwrite").parquet(f"{base}/alerts/batch={batch_id}")

    foreach_batch(read_table_stream(spark, folder, "payment_messages", max_files_per_trigger), batch_fn, f"{base}/checkpoint")
    newest = spark.read.schema("hour LONG, batch LONG").parquet(f"{base}/hours").groupBy("hour").agg(F.max("batch").alias("batch"))
    alerts = spark.read.schema(f"{ALERT}, batch LONG").parquet(f"{base}/alerts")
    return alerts.join(newest, ["hour", "batch"]).drop("hour", "batch")
