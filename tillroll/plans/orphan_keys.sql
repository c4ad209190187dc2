-- Raw child rows without a parent for the four star relationships.
SELECT 'fact_orders.customer_id -> dim_customers.customer_id' AS relationship, count(*)::BIGINT AS orphan_rows,
       count(DISTINCT customer_id)::BIGINT AS distinct_orphan_keys
FROM fact_orders o WHERE NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_id = o.customer_id)
UNION ALL
SELECT 'fact_orders.store_id -> dim_stores.store_id', count(*), count(DISTINCT store_id)
FROM fact_orders o WHERE NOT EXISTS (SELECT 1 FROM dim_stores s WHERE s.store_id = o.store_id)
UNION ALL
SELECT 'fact_order_items.order_id -> fact_orders.order_id', count(*), count(DISTINCT order_id)
FROM fact_order_items l WHERE NOT EXISTS (SELECT 1 FROM fact_orders o WHERE o.order_id = l.order_id)
UNION ALL
SELECT 'fact_order_items.product_id -> dim_products.product_id', count(*), count(DISTINCT product_id)
FROM fact_order_items l WHERE NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_id = l.product_id)
