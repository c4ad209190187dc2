-- Completed revenue per category with its share of all categorised revenue.
WITH o AS (SELECT DISTINCT * FROM fact_orders WHERE order_status = 'Completed'),
l AS (SELECT DISTINCT * FROM fact_order_items),
p AS (SELECT DISTINCT product_id, category FROM dim_products),
c AS (SELECT p.category, sum(abs(l.quantity) * l.unit_price) AS rev
      FROM l JOIN o USING (order_id) JOIN p USING (product_id) GROUP BY 1),
t AS (SELECT CAST(sum(rev) * 100 AS HUGEINT) AS d FROM c)
SELECT category, CAST(rev AS DECIMAL(22,2)) AS revenue,
       CASE WHEN d = 0 THEN NULL ELSE (sign(rev) * ((2 * abs(CAST(rev * 100 AS HUGEINT)) * 1000 + d) // (2 * d)) / 10.0) END::DOUBLE AS pct_of_revenue
FROM c, t
