"""Merchants that share customers.

Payers are cut into blocks of bounded size.  In a block, a table of payers by
merchants, times itself, counts the shared payers of all its pairs at once;
a payer of very many merchants costs one row of it and never a list of pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.plans.payments import match_merchants, merchants, payments
from rillet.session import scratch_path, ship_library

BLOCK_PAYERS = 4000


def shared_customers(block: pa.Table) -> pa.Table:
    """Pairs of merchants in a block of distinct (payer, merchant) rows, with the number of payers of both."""
    _, payer = np.unique(block["payer"].to_numpy(), return_inverse=True)
    ids, merchant = np.unique(block["merchant_id"].to_numpy(), return_inverse=True)
    paid = np.zeros((payer.max() + 1, len(ids)), np.float32)
    paid[payer, merchant] = 1
    shared = np.triu(paid.T @ paid, 1).astype(np.int64)
    a, b = np.nonzero(shared)
    return pa.table({"merchant_a": ids[a], "merchant_b": ids[b], "shared": shared[a, b]})


def merchant_pairs(customers: DataFrame, block_payers: int = BLOCK_PAYERS) -> DataFrame:
    """All pairs of merchants with a payer in common, from distinct rows of ``user_id`` and ``merchant_id``."""
    ship_library(customers.sparkSession)
    sizes = customers.groupBy("merchant_id").agg(F.count("*").alias("payers"))
    everyone = customers.select("user_id").distinct().count()
    blocks = 1 + everyone // block_payers
    dealt = customers.select(
        F.pmod(F.xxhash64("user_id"), F.lit(blocks)).alias("block"), F.xxhash64("user_id", F.lit(1)).alias("payer"), "merchant_id"
    )
    counted = dealt.groupBy("block").applyInArrow(shared_customers, "merchant_a long, merchant_b long, shared long")
    pairs = counted.groupBy("merchant_a", "merchant_b").agg(F.sum("shared").alias("shared_payers"))
    for side in "ab":
        pairs = pairs.join(sizes.select(F.col("merchant_id").alias(f"merchant_{side}"), F.col("payers").alias(f"payers_{side}")), f"merchant_{side}")
    lift = F.col("shared_payers").cast("double") * everyone / (F.col("payers_a").cast("double") * F.col("payers_b"))
    return pairs.select("merchant_a", "merchant_b", "shared_payers", "payers_a", "payers_b", lift.alias("lift"))


def merchant_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """For each pair of merchants the payers they share, and how far that exceeds chance (``lift``)."""
    paid = match_merchants(payments(spark, folder, "merchant", "user_id"), merchants(spark, folder), "inner")
    path = scratch_path(spark, "customers")
    paid.select("user_id", "merchant_id").distinct().write.parquet(path)
    return merchant_pairs(spark.read.parquet(path))
