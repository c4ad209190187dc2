-- Completed sales per day and store over orders and lines that both arrived.
WITH o AS (SELECT DISTINCT order_id, order_date, store_id FROM fact_orders WHERE order_status = 'Completed'),
l AS (SELECT DISTINCT * FROM fact_order_items)
SELECT order_date, store_id, count(DISTINCT order_id)::BIGINT AS orders, sum(abs(quantity))::BIGINT AS units,
       CAST(sum(abs(quantity) * unit_price) AS DECIMAL(22,2)) AS revenue
FROM l JOIN o USING (order_id) GROUP BY 1, 2
