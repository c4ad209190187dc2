-- Median customer value, mean of the top tenth, and their ratio.
WITH o AS (SELECT DISTINCT * FROM fact_orders WHERE order_status = 'Completed' AND customer_id IS NOT NULL),
l AS (SELECT DISTINCT * FROM fact_order_items),
v AS (SELECT o.customer_id, sum(abs(l.quantity) * l.unit_price) AS mon FROM l JOIN o USING (order_id) GROUP BY 1),
r AS (SELECT mon, row_number() OVER (ORDER BY mon DESC, customer_id) AS rk, count(*) OVER () AS n FROM v),
a AS (SELECT max(n) AS n, median(mon::DOUBLE) AS med,
             sum(mon) FILTER (WHERE rk <= floor(n * 0.1)) AS top_sum FROM r)
SELECT n::BIGINT AS customers, med AS median_value, floor(n * 0.1)::BIGINT AS top_decile_customers,
       CASE WHEN n >= 10 THEN top_sum::DOUBLE / floor(n * 0.1) END AS top_decile_mean,
       CASE WHEN n >= 10 AND med <> 0 THEN (top_sum::DOUBLE / floor(n * 0.1)) / med END AS ratio
FROM a
