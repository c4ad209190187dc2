-- The 500 raw lines of existing orders with the smallest MD5 of their id.
WITH l AS (SELECT DISTINCT * FROM fact_order_items),
o AS (SELECT DISTINCT order_id, order_date, customer_id FROM fact_orders),
c AS (SELECT DISTINCT customer_id, region FROM dim_customers),
p AS (SELECT DISTINCT product_id, category, product_name FROM dim_products),
x AS (SELECT l.*, o.order_date, o.customer_id FROM l JOIN o USING (order_id) ORDER BY md5(CAST(l.order_item_id AS VARCHAR)) LIMIT 500)
SELECT x.order_item_id, x.order_id, x.order_date, c.region, p.category, p.product_name, x.quantity, x.unit_price,
       x.line_cost, x.line_total
FROM x LEFT JOIN c USING (customer_id) LEFT JOIN p USING (product_id)
