-- Completed orders by category and discount tier.
WITH o AS (SELECT DISTINCT order_id, order_status, abs(discount_amount) AS disc FROM fact_orders),
l AS (SELECT DISTINCT * FROM fact_order_items),
p AS (SELECT DISTINCT product_id, category FROM dim_products),
x AS (SELECT p.category,
             CASE WHEN o.disc = 0 THEN 'No Discount' WHEN o.disc < 10 THEN 'Low (< $10)'
                  WHEN o.disc < 20 THEN 'Medium ($10-$20)' ELSE 'High (>$20)' END AS tier,
             o.order_id, abs(l.quantity) * l.unit_price AS t, abs(l.quantity) * l.unit_cost AS c
      FROM l JOIN o USING (order_id) JOIN p USING (product_id)
      WHERE o.order_status = 'Completed' AND o.disc IS NOT NULL),
g AS (SELECT category, tier, count(DISTINCT order_id) AS orders, sum(t) AS rev, sum(t - c) AS profit FROM x GROUP BY 1, 2)
SELECT category, tier AS discount_tier, orders::BIGINT AS orders, CAST(rev AS DECIMAL(22,2)) AS revenue,
       CASE WHEN rev = 0 THEN NULL ELSE (sign(profit) * ((2 * abs(CAST(profit * 100 AS HUGEINT)) * 1000 + CAST(rev * 100 AS HUGEINT)) // (2 * CAST(rev * 100 AS HUGEINT))) / 10.0) END::DOUBLE AS gross_margin_pct
FROM g
