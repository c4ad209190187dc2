-- Completed revenue and lines per order month.
WITH o AS (SELECT DISTINCT * FROM fact_orders WHERE order_status = 'Completed'),
l AS (SELECT DISTINCT * FROM fact_order_items)
SELECT strftime(o.order_date, '%Y-%m') AS order_month,
       CAST(sum(abs(l.quantity) * l.unit_price) AS DECIMAL(22,2)) AS revenue,
       count(*)::BIGINT AS lines
FROM l JOIN o USING (order_id)
GROUP BY 1
