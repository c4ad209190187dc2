-- Completed revenue in the first twelve months after launch, per category.
WITH o AS (SELECT DISTINCT * FROM fact_orders),
l AS (SELECT DISTINCT * FROM fact_order_items),
first_m AS (SELECT min(year(order_date) * 12 + month(order_date) - 1) AS f FROM o),
p AS (SELECT DISTINCT product_id, category, year(launch_date) * 12 + month(launch_date) - 1 AS lm
      FROM dim_products WHERE launch_date IS NOT NULL),
lp AS (SELECT p.* FROM p, first_m WHERE lm >= f AND lm <= 2025 * 12 + 11),
per AS (SELECT l.product_id, year(o.order_date) * 12 + month(o.order_date) - 1 AS mi, sum(abs(l.quantity) * l.unit_price) AS rev
        FROM l JOIN o USING (order_id) WHERE o.order_status = 'Completed' AND o.order_date <= DATE '2025-12-31' GROUP BY 1, 2),
x AS (SELECT lp.category, (per.mi - lp.lm)::INTEGER AS k, per.product_id, per.rev FROM per JOIN lp USING (product_id)
      WHERE per.mi - lp.lm BETWEEN 0 AND 11),
c AS (SELECT category, k, count(*) AS launched FROM lp, range(12) AS r(k) WHERE lm + k <= 2025 * 12 + 11 GROUP BY 1, 2),
g AS (SELECT category, k, count(*) AS selling, sum(rev) AS rev FROM x GROUP BY 1, 2)
SELECT g.category, k AS months_since_launch, launched::BIGINT AS launched_products, selling::BIGINT AS products_selling,
       CAST(rev AS DECIMAL(22,2)) AS revenue,
       (sign(rev) * ((2 * abs(CAST(rev * 100 AS HUGEINT)) * 100 + launched * 100) // (2 * launched * 100)) / 100.0)::DOUBLE AS avg_revenue_per_launch
FROM g JOIN c USING (category, k)
