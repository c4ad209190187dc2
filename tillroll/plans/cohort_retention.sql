-- Distinct active customers per first-purchase cohort at month offsets 0-6.
WITH o AS (SELECT DISTINCT order_id, customer_id, order_date FROM fact_orders
           WHERE order_status = 'Completed' AND customer_id IS NOT NULL),
cm AS (SELECT DISTINCT customer_id, year(order_date) * 12 + month(order_date) AS mi, date_trunc('month', order_date) AS ms FROM o),
f AS (SELECT customer_id, min(mi) AS c, min(ms) AS cs FROM cm GROUP BY 1)
SELECT strftime(f.cs, '%Y-%m') AS cohort_month, (cm.mi - f.c)::INTEGER AS months_since_first_purchase,
       count(DISTINCT cm.customer_id)::BIGINT AS active_customers
FROM cm JOIN f USING (customer_id)
WHERE cm.mi - f.c BETWEEN 0 AND 6
GROUP BY 1, 2
