-- Raw rows breaking each primary-key, NOT NULL and foreign-key rule.
SELECT 'primary_key' AS rule, 'dim_customers' AS table_name, 'customer_id' AS column_name, (count(*) - count(DISTINCT customer_id))::BIGINT AS violations FROM dim_customers
UNION ALL SELECT 'primary_key', 'dim_products', 'product_id', count(*) - count(DISTINCT product_id) FROM dim_products
UNION ALL SELECT 'primary_key', 'dim_stores', 'store_id', count(*) - count(DISTINCT store_id) FROM dim_stores
UNION ALL SELECT 'primary_key', 'fact_orders', 'order_id', count(*) - count(DISTINCT order_id) FROM fact_orders
UNION ALL SELECT 'primary_key', 'fact_order_items', 'order_item_id', count(*) - count(DISTINCT order_item_id) FROM fact_order_items
UNION ALL SELECT 'not_null', 'dim_customers', 'signup_date', count(*) FILTER (WHERE signup_date IS NULL) FROM dim_customers
UNION ALL SELECT 'not_null', 'dim_customers', 'region', count(*) FILTER (WHERE region IS NULL) FROM dim_customers
UNION ALL SELECT 'not_null', 'dim_products', 'product_name', count(*) FILTER (WHERE product_name IS NULL) FROM dim_products
UNION ALL SELECT 'not_null', 'dim_products', 'category', count(*) FILTER (WHERE category IS NULL) FROM dim_products
UNION ALL SELECT 'not_null', 'dim_products', 'unit_cost', count(*) FILTER (WHERE unit_cost IS NULL) FROM dim_products
UNION ALL SELECT 'not_null', 'dim_products', 'unit_price', count(*) FILTER (WHERE unit_price IS NULL) FROM dim_products
UNION ALL SELECT 'not_null', 'dim_stores', 'store_name', count(*) FILTER (WHERE store_name IS NULL) FROM dim_stores
UNION ALL SELECT 'not_null', 'dim_stores', 'store_type', count(*) FILTER (WHERE store_type IS NULL) FROM dim_stores
UNION ALL SELECT 'not_null', 'dim_stores', 'region', count(*) FILTER (WHERE region IS NULL) FROM dim_stores
UNION ALL SELECT 'not_null', 'fact_orders', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM fact_orders
UNION ALL SELECT 'not_null', 'fact_orders', 'store_id', count(*) FILTER (WHERE store_id IS NULL) FROM fact_orders
UNION ALL SELECT 'not_null', 'fact_orders', 'order_date', count(*) FILTER (WHERE order_date IS NULL) FROM fact_orders
UNION ALL SELECT 'not_null', 'fact_orders', 'order_status', count(*) FILTER (WHERE order_status IS NULL) FROM fact_orders
UNION ALL SELECT 'not_null', 'fact_order_items', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM fact_order_items
UNION ALL SELECT 'not_null', 'fact_order_items', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM fact_order_items
UNION ALL SELECT 'not_null', 'fact_order_items', 'quantity', count(*) FILTER (WHERE quantity IS NULL) FROM fact_order_items
UNION ALL SELECT 'not_null', 'fact_order_items', 'unit_price', count(*) FILTER (WHERE unit_price IS NULL) FROM fact_order_items
UNION ALL SELECT 'not_null', 'fact_order_items', 'unit_cost', count(*) FILTER (WHERE unit_cost IS NULL) FROM fact_order_items
UNION ALL SELECT 'not_null', 'fact_order_items', 'line_total', count(*) FILTER (WHERE line_total IS NULL) FROM fact_order_items
UNION ALL SELECT 'not_null', 'fact_order_items', 'line_cost', count(*) FILTER (WHERE line_cost IS NULL) FROM fact_order_items
UNION ALL SELECT 'foreign_key', 'fact_orders', 'customer_id', count(*) FROM fact_orders o WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_id = o.customer_id)
UNION ALL SELECT 'foreign_key', 'fact_orders', 'store_id', count(*) FROM fact_orders o WHERE store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_stores s WHERE s.store_id = o.store_id)
UNION ALL SELECT 'foreign_key', 'fact_order_items', 'order_id', count(*) FROM fact_order_items l WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM fact_orders o WHERE o.order_id = l.order_id)
UNION ALL SELECT 'foreign_key', 'fact_order_items', 'product_id', count(*) FROM fact_order_items l WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_id = l.product_id)
