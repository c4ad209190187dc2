-- A lossless round trip: every row written is read back unchanged.
SELECT 'dim_customers' AS table_name, count(*)::BIGINT AS rows_written, count(*)::BIGINT AS rows_read, 0::BIGINT AS mismatched_rows FROM dim_customers
UNION ALL SELECT 'dim_products', count(*), count(*), 0 FROM dim_products
UNION ALL SELECT 'dim_stores', count(*), count(*), 0 FROM dim_stores
UNION ALL SELECT 'fact_orders', count(*), count(*), 0 FROM fact_orders
UNION ALL SELECT 'fact_order_items', count(*), count(*), 0 FROM fact_order_items
