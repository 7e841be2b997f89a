"""Reference SQL (DuckDB dialect) for the benchmark-style queries."""

TPCH_PRICING_SUMMARY_SQL = """
SELECT l_returnflag, l_linestatus, sum(l_quantity) AS sum_qty, sum(l_extendedprice) AS sum_base_price,
       sum(l_extendedprice * (1 - l_discount)) AS sum_disc_price,
       sum(l_extendedprice * (1 - l_discount) * (1 + l_tax)) AS sum_charge,
       avg(l_quantity) AS avg_qty, avg(l_extendedprice) AS avg_price, avg(l_discount) AS avg_disc, count(*) AS count_order
FROM lineitem WHERE l_shipdate <= TIMESTAMP '1998-09-02 00:00:00'
GROUP BY l_returnflag, l_linestatus
"""

TPCH_REVENUE_BY_NATION_SQL = """
SELECT n_name, sum(l_extendedprice * (1 - l_discount)) AS revenue
FROM lineitem
JOIN orders ON l_orderkey = o_orderkey
JOIN customer ON o_custkey = c_custkey
JOIN supplier ON l_suppkey = s_suppkey AND c_nationkey = s_nationkey
JOIN nation ON s_nationkey = n_nationkey
JOIN region ON n_regionkey = r_regionkey
WHERE r_name = 'ASIA' AND o_orderdate >= TIMESTAMP '1997-01-01' AND o_orderdate < TIMESTAMP '1998-01-01'
GROUP BY n_name
"""

SALES_STAR_REVENUE_SQL = """
SELECT CAST(year(o_orderdate) AS INTEGER) AS sale_year, p_brand, c_mktsegment,
       sum(l_extendedprice * (1 - l_discount)) AS revenue, sum(l_quantity) AS quantity, count(*) AS lines
FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN customer ON o_custkey = c_custkey
JOIN part ON l_partkey = p_partkey
GROUP BY 1, 2, 3
"""

TPCH_LARGE_ORDERS_SQL = """
WITH large AS (SELECT l_orderkey, sum(l_quantity) AS quantity FROM lineitem GROUP BY 1 HAVING sum(l_quantity) > 300)
SELECT c_name, c_custkey, o_orderkey, CAST(o_orderdate AS DATE) AS o_orderdate, o_totalprice, quantity
FROM orders JOIN large ON l_orderkey = o_orderkey JOIN customer ON o_custkey = c_custkey
ORDER BY o_totalprice DESC NULLS LAST, orders.o_orderdate NULLS LAST, o_orderkey NULLS LAST LIMIT 100
"""

TPCH_MARKET_SHARE_SQL = """
SELECT CAST(year(o_orderdate) AS INTEGER) AS o_year,
       COALESCE(sum(v) FILTER (WHERE sn.n_name = 'NATION_1'), 0) / NULLIF(sum(v), 0) AS mkt_share
FROM (SELECT *, l_extendedprice * (1 - l_discount) AS v FROM lineitem)
JOIN part ON l_partkey = p_partkey JOIN supplier ON l_suppkey = s_suppkey JOIN orders ON l_orderkey = o_orderkey
JOIN customer ON o_custkey = c_custkey
JOIN nation cn ON c_nationkey = cn.n_nationkey JOIN region ON cn.n_regionkey = r_regionkey
JOIN nation sn ON s_nationkey = sn.n_nationkey
WHERE r_name = 'AMERICA' AND p_type = 'ECONOMY' AND v IS NOT NULL AND year(o_orderdate) IN (1995, 1996)
GROUP BY 1
"""
