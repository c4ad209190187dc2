-- RFM quartile scores and segments; the 25 customers with most spend.
WITH o AS (SELECT DISTINCT * FROM fact_orders WHERE order_status = 'Completed' AND customer_id IS NOT NULL),
l AS (SELECT DISTINCT * FROM fact_order_items),
g AS (SELECT o.customer_id, max(o.order_date) AS last, count(DISTINCT o.order_id) AS freq,
             sum(abs(l.quantity) * l.unit_price) AS mon
      FROM l JOIN o USING (order_id) GROUP BY 1),
s AS (SELECT *, ntile(4) OVER (ORDER BY last DESC, customer_id) AS r,
                ntile(4) OVER (ORDER BY freq, customer_id) AS f,
                ntile(4) OVER (ORDER BY mon, customer_id) AS m
      FROM g)
SELECT customer_id, (DATE '2025-12-31' - last)::INTEGER AS recency_days, freq::BIGINT AS frequency,
       CAST(mon AS DECIMAL(22,2)) AS monetary, r::INTEGER AS recency_score, f::INTEGER AS frequency_score,
       m::INTEGER AS monetary_score,
       CASE WHEN r >= 3 AND f >= 3 AND m >= 3 THEN 'Champions'
            WHEN r >= 3 AND f <= 2 THEN 'New / Promising'
            WHEN r <= 2 AND f >= 3 AND m >= 3 THEN 'At Risk (High Value)'
            WHEN r <= 2 AND f <= 2 THEN 'Lost / Dormant'
            ELSE 'Needs Attention' END AS customer_segment
FROM s ORDER BY mon DESC, customer_id LIMIT 25
