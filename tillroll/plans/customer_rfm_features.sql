-- Per-customer recency, frequency, monetary and average order value.
WITH o AS (SELECT DISTINCT * FROM fact_orders),
l AS (SELECT DISTINCT * FROM fact_order_items),
t AS (SELECT o.customer_id, o.order_id, o.order_date, o.order_status, abs(l.quantity) * l.unit_price AS amt
      FROM l JOIN o USING (order_id)),
snap AS (SELECT max(order_date) + 1 AS s FROM t),
g AS (SELECT customer_id, max(order_date) AS last, count(DISTINCT order_id) AS freq, sum(amt) AS mon
      FROM t WHERE order_status = 'Completed' AND customer_id IS NOT NULL GROUP BY 1)
SELECT customer_id, (snap.s - last)::INTEGER AS recency_days, freq::BIGINT AS frequency,
       CAST(mon AS DECIMAL(22,2)) AS monetary,
       CAST(((2 * CAST(mon * 100 AS HUGEINT) * 100 + freq * 100) // (2 * freq * 100)) / 100.0 AS DECIMAL(22,2)) AS avg_order_value
FROM g, snap
