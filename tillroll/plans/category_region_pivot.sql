-- Completed revenue by category (rows) and customer region (columns).
WITH o AS (SELECT DISTINCT * FROM fact_orders WHERE order_status = 'Completed'),
l AS (SELECT DISTINCT * FROM fact_order_items),
p AS (SELECT DISTINCT product_id, category FROM dim_products),
c AS (SELECT DISTINCT customer_id, region FROM dim_customers),
x AS (SELECT p.category, c.region, abs(l.quantity) * l.unit_price AS t
      FROM l JOIN o USING (order_id) JOIN p USING (product_id) LEFT JOIN c ON c.customer_id = o.customer_id)
SELECT category,
       CAST(sum(t) FILTER (WHERE region = 'North') AS DECIMAL(22,2)) AS revenue_north,
       CAST(sum(t) FILTER (WHERE region = 'South') AS DECIMAL(22,2)) AS revenue_south,
       CAST(sum(t) FILTER (WHERE region = 'East') AS DECIMAL(22,2)) AS revenue_east,
       CAST(sum(t) FILTER (WHERE region = 'West') AS DECIMAL(22,2)) AS revenue_west,
       CAST(sum(t) FILTER (WHERE region = 'Central') AS DECIMAL(22,2)) AS revenue_central,
       CAST(sum(t) FILTER (WHERE region = 'Islands') AS DECIMAL(22,2)) AS revenue_islands,
       CAST(sum(t) FILTER (WHERE region IS NULL OR region NOT IN ('North', 'South', 'East', 'West', 'Central', 'Islands')) AS DECIMAL(22,2)) AS revenue_other,
       CAST(sum(t) AS DECIMAL(22,2)) AS revenue_total
FROM x GROUP BY category
