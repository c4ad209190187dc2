-- Exact product lookup for every order line.
WITH l AS (SELECT DISTINCT order_item_id, product_id FROM fact_order_items),
p AS (SELECT DISTINCT product_id, product_name, category, brand, unit_price FROM dim_products)
SELECT l.order_item_id, l.product_id, p.product_name, p.category, p.brand, p.unit_price AS list_price
FROM l LEFT JOIN p USING (product_id)
