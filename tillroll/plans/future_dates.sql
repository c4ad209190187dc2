-- Orders dated after the data's end.
SELECT DATE '2025-12-31' AS as_of,
       count(*) FILTER (WHERE order_date > DATE '2025-12-31')::BIGINT AS future_rows,
       count(DISTINCT order_id) FILTER (WHERE order_date > DATE '2025-12-31')::BIGINT AS future_orders,
       max(order_date) AS latest_date
FROM fact_orders
