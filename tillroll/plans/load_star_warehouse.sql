-- Loaded and rejected distinct keys per table of the typed warehouse load.
WITH c AS (SELECT DISTINCT * FROM dim_customers),
p AS (SELECT DISTINCT * FROM dim_products),
s AS (SELECT DISTINCT * FROM dim_stores),
o AS (SELECT DISTINCT * FROM fact_orders),
l AS (SELECT DISTINCT * FROM fact_order_items),
cl AS (SELECT customer_id FROM c WHERE signup_date IS NOT NULL AND region IS NOT NULL),
pl AS (SELECT product_id FROM p WHERE product_name IS NOT NULL AND category IS NOT NULL AND unit_cost IS NOT NULL AND unit_price IS NOT NULL),
sl AS (SELECT store_id FROM s WHERE store_name IS NOT NULL AND store_type IS NOT NULL AND region IS NOT NULL),
ol AS (SELECT order_id FROM o WHERE customer_id IN (SELECT customer_id FROM cl) AND store_id IN (SELECT store_id FROM sl)
       AND order_date IS NOT NULL AND order_status IS NOT NULL),
ll AS (SELECT order_item_id FROM l WHERE order_id IN (SELECT order_id FROM ol) AND product_id IN (SELECT product_id FROM pl)
       AND quantity IS NOT NULL AND unit_price IS NOT NULL AND unit_cost IS NOT NULL AND line_total IS NOT NULL AND line_cost IS NOT NULL),
t AS (
    SELECT 'dim_customers' AS table_name, (SELECT count(*) FROM cl) AS loaded, (SELECT count(*) FROM c) AS total
    UNION ALL SELECT 'dim_products', (SELECT count(*) FROM pl), (SELECT count(*) FROM p)
    UNION ALL SELECT 'dim_stores', (SELECT count(*) FROM sl), (SELECT count(*) FROM s)
    UNION ALL SELECT 'fact_orders', (SELECT count(*) FROM ol), (SELECT count(*) FROM o)
    UNION ALL SELECT 'fact_order_items', (SELECT count(*) FROM ll), (SELECT count(*) FROM l)
)
SELECT table_name, 'loaded' AS outcome, loaded::BIGINT AS rows FROM t
UNION ALL SELECT table_name, 'rejected', (total - loaded)::BIGINT FROM t
