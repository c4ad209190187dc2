-- Top three product names by revenue per category, every status, ties kept.
WITH o AS (SELECT DISTINCT order_id FROM fact_orders),
l AS (SELECT DISTINCT * FROM fact_order_items),
p AS (SELECT DISTINCT product_id, category, product_name FROM dim_products),
g AS (SELECT p.category, p.product_name, sum(abs(l.quantity) * l.unit_price) AS rev, sum(abs(l.quantity)) AS units
      FROM l JOIN o USING (order_id) JOIN p USING (product_id) GROUP BY 1, 2),
r AS (SELECT *, rank() OVER (PARTITION BY category ORDER BY rev DESC) AS rk FROM g)
SELECT category, product_name, CAST(rev AS DECIMAL(22,2)) AS total_revenue, units::BIGINT AS units_sold,
       rk::INTEGER AS revenue_rank_in_category
FROM r WHERE rk <= 3
