-- Keyed orders table: one row per order, future-dated rows quarantined.
SELECT DISTINCT order_id, customer_id, store_id, order_date, order_status, payment_method, shipping_cost,
       discount_amount, strftime(order_date, '%Y-%m') AS order_month
FROM fact_orders
WHERE order_date <= DATE '2025-12-31' OR order_date IS NULL
