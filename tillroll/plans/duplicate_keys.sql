-- Surplus rows per key in four raw tables; NULL counts as one key value.
SELECT 'dim_customers' AS table_name, 'customer_id' AS key_column,
       (count(*) - count(DISTINCT customer_id) - max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END))::BIGINT AS surplus_rows,
       (count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_keys FROM dim_customers
UNION ALL
SELECT 'dim_products', 'product_id', (count(*) - count(DISTINCT product_id) - max(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END))::BIGINT,
       (count(DISTINCT product_id) + max(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END))::BIGINT FROM dim_products
UNION ALL
SELECT 'fact_orders', 'order_id', (count(*) - count(DISTINCT order_id) - max(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END))::BIGINT,
       (count(DISTINCT order_id) + max(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END))::BIGINT FROM fact_orders
UNION ALL
SELECT 'fact_order_items', 'order_item_id', (count(*) - count(DISTINCT order_item_id) - max(CASE WHEN order_item_id IS NULL THEN 1 ELSE 0 END))::BIGINT,
       (count(DISTINCT order_item_id) + max(CASE WHEN order_item_id IS NULL THEN 1 ELSE 0 END))::BIGINT FROM fact_order_items
