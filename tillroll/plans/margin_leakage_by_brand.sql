-- Completed revenue at paid and list prices per brand, and the margin at each.
WITH o AS (SELECT DISTINCT * FROM fact_orders WHERE order_status = 'Completed'),
l AS (SELECT DISTINCT * FROM fact_order_items),
p AS (SELECT DISTINCT product_id, brand, unit_price AS list_price FROM dim_products),
per AS (SELECT l.product_id, sum(abs(l.quantity) * l.unit_price) AS paid, sum(abs(l.quantity) * l.unit_cost) AS cost,
               sum(abs(l.quantity)) AS units
        FROM l JOIN o USING (order_id) GROUP BY 1),
g AS (SELECT p.brand, sum(paid) AS paid, sum(units * list_price) AS list, sum(cost) AS cost FROM per JOIN p USING (product_id) GROUP BY 1)
SELECT brand, CAST(paid AS DECIMAL(22,2)) AS paid_revenue, CAST(list AS DECIMAL(22,2)) AS list_revenue,
       CAST(list - paid AS DECIMAL(22,2)) AS price_leakage,
       CASE WHEN paid = 0 THEN NULL ELSE (sign(paid - cost) * ((2 * abs(CAST((paid - cost) * 100 AS HUGEINT)) * 1000 + CAST(paid * 100 AS HUGEINT)) // (2 * CAST(paid * 100 AS HUGEINT))) / 10.0) END::DOUBLE AS paid_margin_pct,
       CASE WHEN list = 0 THEN NULL ELSE (sign(list - cost) * ((2 * abs(CAST((list - cost) * 100 AS HUGEINT)) * 1000 + CAST(list * 100 AS HUGEINT)) // (2 * CAST(list * 100 AS HUGEINT))) / 10.0) END::DOUBLE AS list_margin_pct
FROM g
