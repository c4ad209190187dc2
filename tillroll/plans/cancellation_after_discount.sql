-- Cancelled-or-refunded share of orders per discount tier.
WITH o AS (SELECT DISTINCT order_id, order_status, abs(discount_amount) AS d FROM fact_orders WHERE discount_amount IS NOT NULL),
g AS (SELECT CASE WHEN d = 0 THEN 'No Discount' WHEN d < 10 THEN 'Low (< $10)' WHEN d < 20 THEN 'Medium ($10-$20)'
                  ELSE 'High (>$20)' END AS discount_tier,
             count(*) AS n, count(*) FILTER (WHERE order_status IN ('Cancelled', 'Refunded')) AS p
      FROM o GROUP BY 1)
SELECT discount_tier, n::BIGINT AS orders, p::BIGINT AS problem_orders,
       (((2 * p * 1000 + n) // (2 * n)) / 10.0)::DOUBLE AS problem_rate_pct
FROM g
