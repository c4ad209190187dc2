-- Row and column counts of the raw star tables and their total.
WITH t AS (
    SELECT 'dim_customers' AS table_name, (SELECT count(*) FROM dim_customers) AS rows, 12 AS columns
    UNION ALL SELECT 'dim_products', (SELECT count(*) FROM dim_products), 8
    UNION ALL SELECT 'dim_stores', (SELECT count(*) FROM dim_stores), 8
    UNION ALL SELECT 'fact_orders', (SELECT count(*) FROM fact_orders), 8
    UNION ALL SELECT 'fact_order_items', (SELECT count(*) FROM fact_order_items), 8
)
SELECT table_name, rows::BIGINT AS rows, columns::INTEGER AS columns FROM t
UNION ALL SELECT 'total', sum(rows)::BIGINT, NULL::INTEGER FROM t
