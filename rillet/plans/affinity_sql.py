"""Reference SQL (DuckDB dialect) for merchants that share customers."""

from rillet.plans.payments_sql import WITH_PAYMENTS

MERCHANT_AFFINITY_SQL = WITH_PAYMENTS + r""",
c AS (SELECT DISTINCT user_id, merchant_id FROM pm WHERE merchant_id IS NOT NULL),
n AS (SELECT merchant_id, count(*) AS payers FROM c GROUP BY merchant_id)
SELECT a.merchant_id AS merchant_a, b.merchant_id AS merchant_b, count(*) AS shared_payers,
       any_value(na.payers) AS payers_a, any_value(nb.payers) AS payers_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT user_id) FROM c) / (any_value(na.payers)::DOUBLE * any_value(nb.payers)) AS lift
FROM c a JOIN c b ON a.user_id = b.user_id AND a.merchant_id < b.merchant_id
JOIN n na ON na.merchant_id = a.merchant_id JOIN n nb ON nb.merchant_id = b.merchant_id
GROUP BY 1, 2
"""
