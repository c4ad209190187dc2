-- Raw rows with a negative quantity or discount, and the column minimum.
SELECT 'fact_order_items' AS table_name, 'quantity' AS column_name,
       count(*) FILTER (WHERE quantity < 0)::BIGINT AS negative_rows, CAST(min(quantity) AS DECIMAL(12,2)) AS min_value
FROM fact_order_items
UNION ALL
SELECT 'fact_orders', 'discount_amount', count(*) FILTER (WHERE discount_amount < 0)::BIGINT,
       CAST(min(discount_amount) AS DECIMAL(12,2))
FROM fact_orders
