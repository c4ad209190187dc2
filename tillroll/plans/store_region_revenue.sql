-- Completed revenue and orders by store region against customer region.
WITH o AS (SELECT DISTINCT * FROM fact_orders WHERE order_status = 'Completed'),
l AS (SELECT order_id, sum(abs(quantity) * unit_price) AS rev FROM (SELECT DISTINCT * FROM fact_order_items) GROUP BY 1),
c AS (SELECT DISTINCT customer_id, region FROM dim_customers)
SELECT s.region AS store_region, c.region AS customer_region, CAST(sum(l.rev) AS DECIMAL(22,2)) AS revenue,
       count(*)::BIGINT AS orders
FROM o JOIN l USING (order_id) LEFT JOIN dim_stores s ON s.store_id = o.store_id
LEFT JOIN c ON c.customer_id = o.customer_id
GROUP BY 1, 2
