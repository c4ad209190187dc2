-- Completed revenue per day with a seven-row trailing mean.
WITH o AS (SELECT DISTINCT * FROM fact_orders WHERE order_status = 'Completed'),
l AS (SELECT DISTINCT * FROM fact_order_items),
d AS (
    SELECT o.order_date, sum(abs(l.quantity) * l.unit_price) AS revenue
    FROM l JOIN o USING (order_id) GROUP BY o.order_date
),
w AS (
    SELECT order_date, revenue,
           CAST(sum(revenue) OVER (ORDER BY order_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) * 100 AS HUGEINT) AS n,
           count(*) OVER (ORDER BY order_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) * 100 AS d
    FROM d
)
SELECT order_date, CAST(revenue AS DECIMAL(22,2)) AS revenue,
       (sign(n) * ((2 * abs(n) * 100 + d) // (2 * d)) / 100.0)::DOUBLE AS moving_avg_7day
FROM w
