-- Share of each first-purchase cohort that orders again within 90 days of the first order.
WITH o AS (SELECT DISTINCT order_id, customer_id, order_date FROM fact_orders
           WHERE order_status = 'Completed' AND customer_id IS NOT NULL AND order_date <= DATE '2025-12-31'),
f AS (SELECT customer_id, min(order_date) AS first_d FROM o GROUP BY 1),
c AS (SELECT f.customer_id, f.first_d, count(*) FILTER (WHERE o.order_date - f.first_d <= 90) AS early
      FROM f JOIN o USING (customer_id) GROUP BY 1, 2),
g AS (SELECT strftime(first_d, '%Y-%m') AS cohort_month, count(*) AS customers, CASE WHEN max(last_day(first_d)) + 90 <= DATE '2025-12-31' THEN count(*) FILTER (WHERE early >= 2) END AS rep
      FROM c GROUP BY 1)
SELECT cohort_month, customers::BIGINT AS customers, rep::BIGINT AS repeat_customers,
       (((2 * rep * 1000 + customers) // (2 * customers)) / 10.0)::DOUBLE AS repeat_pct
FROM g
