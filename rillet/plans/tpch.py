"""Benchmark-style queries over the generated star schema.

The generated tables follow the TPC-H layout in part; literals are chosen
for their key and date ranges.  Joins are left to the optimizer: the small
dimensions (nation, region) broadcast by size, the large ones shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.sources.tables import read_table


def tpch_pricing_summary(spark: SparkSession, folder: str, cutoff: str = "1998-09-02") -> DataFrame:
    """Pricing summary by return flag and line status up to ``cutoff``."""
    li = read_table(spark, folder, "lineitem").where(
        F.col("l_shipdate") <= F.lit(cutoff).cast("timestamp_ntz")
    )
    disc = F.col("l_extendedprice") * (1 - F.col("l_discount"))
    return li.groupBy("l_returnflag", "l_linestatus").agg(
        F.sum("l_quantity").alias("sum_qty"),
        F.sum("l_extendedprice").alias("sum_base_price"),
        F.sum(disc).alias("sum_disc_price"),
        F.sum(disc * (1 + F.col("l_tax"))).alias("sum_charge"),
        F.avg("l_quantity").alias("avg_qty"),
        F.avg("l_extendedprice").alias("avg_price"),
        F.avg("l_discount").alias("avg_disc"),
        F.count(F.lit(1)).alias("count_order"),
    )


def tpch_revenue_by_nation(spark: SparkSession, folder: str, region: str = "ASIA",
                           year: int = 1997) -> DataFrame:
    """Local-supplier revenue per nation in one region and year."""
    t = {n: read_table(spark, folder, n) for n in ("lineitem", "orders", "customer", "supplier", "nation", "region")}
    start = F.lit(f"{year}-01-01").cast("timestamp_ntz")
    end = F.lit(f"{year + 1}-01-01").cast("timestamp_ntz")
    o = t["orders"].where((F.col("o_orderdate") >= start) & (F.col("o_orderdate") < end))
    r = t["region"].where(F.col("r_name") == region)
    n = t["nation"].join(r, F.col("n_regionkey") == F.col("r_regionkey"))
    s = t["supplier"].join(n, F.col("s_nationkey") == F.col("n_nationkey"))
    joined = (
        t["lineitem"]
        .join(o, F.col("l_orderkey") == F.col("o_orderkey"))
        .join(t["customer"], F.col("o_custkey") == F.col("c_custkey"))
        .join(s, (F.col("l_suppkey") == F.col("s_suppkey")) & (F.col("c_nationkey") == F.col("s_nationkey")))
    )
    return joined.groupBy("n_name").agg(
        F.sum(F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("revenue")
    )


def tpch_large_orders(spark: SparkSession, folder: str, quantity: float = 300, rows: int = 100) -> DataFrame:
    """The most expensive orders among those of more than ``quantity`` items, with their customers."""
    sums = read_table(spark, folder, "lineitem").groupBy("l_orderkey").agg(F.sum("l_quantity").alias("quantity"))
    large = sums.where(F.col("quantity") > quantity)
    orders, customers = read_table(spark, folder, "orders"), read_table(spark, folder, "customer")
    return (
        orders.join(large, F.col("o_orderkey") == F.col("l_orderkey"))
        .join(customers, F.col("o_custkey") == F.col("c_custkey"))
        .orderBy(F.desc_nulls_last("o_totalprice"), F.asc_nulls_last("o_orderdate"), F.asc_nulls_last("o_orderkey"))
        .limit(rows)
        .select("c_name", "c_custkey", "o_orderkey", F.to_date("o_orderdate").alias("o_orderdate"), "o_totalprice", "quantity")
    )


def tpch_market_share(spark: SparkSession, folder: str, nation: str = "NATION_1", region: str = "AMERICA",
                      part_type: str = "ECONOMY", years: tuple[int, int] = (1995, 1996)) -> DataFrame:
    """A nation's share of what customers of a region pay for one type of part, by year."""
    t = {n: read_table(spark, folder, n) for n in ("lineitem", "part", "supplier", "orders", "customer", "nation", "region")}
    start, end = (F.lit(f"{y}-01-01").cast("timestamp_ntz") for y in (years[0], years[1] + 1))
    here = t["nation"].join(t["region"].where(F.col("r_name") == region), F.col("n_regionkey") == F.col("r_regionkey"))
    buyers = t["customer"].join(here, F.col("c_nationkey") == F.col("n_nationkey")).select("c_custkey")
    sellers = t["supplier"].join(t["nation"], F.col("s_nationkey") == F.col("n_nationkey")).select("s_suppkey", "n_name")
    sold = (
        t["lineitem"]
        .join(t["part"].where(F.col("p_type") == part_type), F.col("l_partkey") == F.col("p_partkey"))
        .join(t["orders"].where((F.col("o_orderdate") >= start) & (F.col("o_orderdate") < end)), F.col("l_orderkey") == F.col("o_orderkey"))
        .join(buyers, F.col("o_custkey") == F.col("c_custkey"))
        .join(sellers, F.col("l_suppkey") == F.col("s_suppkey"))
        .select(F.year("o_orderdate").alias("o_year"), "n_name", (F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("volume"))
        .where("volume IS NOT NULL")
    )
    own = F.sum(F.when(F.col("n_name") == nation, F.col("volume")).otherwise(0.0))
    return sold.groupBy("o_year").agg(F.try_divide(own, F.sum("volume")).alias("mkt_share"))


def sales_star(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Sales fact with date, part and customer dimensions, registered as
    the views ``sales_fact``, ``date_dim``, ``part_dim`` and ``customer_dim``."""
    li = read_table(spark, folder, "lineitem")
    o = read_table(spark, folder, "orders")
    c = read_table(spark, folder, "customer")
    p = read_table(spark, folder, "part")
    fact = (
        li.join(o, F.col("l_orderkey") == F.col("o_orderkey"))
        .select(
            F.to_date("o_orderdate").alias("date_key"),
            F.col("l_partkey").alias("part_key"),
            F.col("o_custkey").alias("customer_key"),
            (F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("revenue"),
            F.col("l_quantity").alias("quantity"),
        )
    )
    bounds = o.agg(F.to_date(F.min("o_orderdate")).alias("d0"), F.to_date(F.max("o_orderdate")).alias("d1"))
    dates = bounds.select(F.explode(F.sequence("d0", "d1")).alias("date_key")).select(
        "date_key",
        F.year("date_key").alias("year"),
        F.month("date_key").alias("month"),
        F.dayofmonth("date_key").alias("day"),
    )
    star = {
        "sales_fact": fact,
        "date_dim": dates,
        "part_dim": p.select(F.col("p_partkey").alias("part_key"), "p_brand", "p_type", "p_size"),
        "customer_dim": c.select(F.col("c_custkey").alias("customer_key"), "c_mktsegment", "c_nationkey"),
    }
    for name, df in star.items():
        df.createOrReplaceTempView(name)
    return star


def sales_star_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue by year, brand and market segment over the sales star."""
    sales_star(spark, folder)
    return spark.sql(
        """
        SELECT year(f.date_key) AS sale_year, p.p_brand, c.c_mktsegment,
               SUM(f.revenue) AS revenue, SUM(f.quantity) AS quantity, COUNT(*) AS lines
        FROM sales_fact f
        JOIN part_dim p ON f.part_key = p.part_key
        JOIN customer_dim c ON f.customer_key = c.customer_key
        GROUP BY year(f.date_key), p.p_brand, c.c_mktsegment
        """
    )
