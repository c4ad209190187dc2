-- Measures per month under year 2024, online stores and the Kitchen category.
WITH o AS (SELECT DISTINCT fo.* FROM fact_orders fo JOIN dim_stores s USING (store_id)
           WHERE year(fo.order_date) = 2024 AND s.store_type = 'Online'),
k AS (SELECT DISTINCT product_id FROM dim_products WHERE category = 'Kitchen'),
l AS (SELECT order_id, sum(abs(quantity) * unit_price) AS rev
      FROM (SELECT DISTINCT * FROM fact_order_items) WHERE product_id IN (SELECT product_id FROM k) GROUP BY 1),
x AS (SELECT strftime(o.order_date, '%Y-%m') AS m, o.order_id, o.customer_id, l.rev FROM o LEFT JOIN l USING (order_id)),
pc AS (SELECT m, customer_id, count(*) AS n FROM x WHERE customer_id IS NOT NULL GROUP BY 1, 2),
cu AS (SELECT m, count(*) AS active, count(*) FILTER (WHERE n >= 2) AS rep FROM pc GROUP BY 1),
g AS (SELECT m, coalesce(sum(rev), 0) AS rev, count(*) AS orders FROM x GROUP BY 1)
SELECT g.m AS order_month, CAST(rev AS DECIMAL(22,2)) AS revenue, orders::BIGINT AS orders,
       coalesce(active, 0)::BIGINT AS active_customers, rev::DOUBLE / orders AS avg_order_value,
       CASE WHEN coalesce(active, 0) = 0 THEN NULL ELSE rep::DOUBLE / active END AS repeat_purchase_rate
FROM g LEFT JOIN cu USING (m)
