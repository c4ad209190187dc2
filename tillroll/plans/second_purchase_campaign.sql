-- Customers who ordered once in their first week, and whether they come back in the second.
WITH o AS (SELECT DISTINCT order_id, customer_id, order_date FROM fact_orders WHERE order_status = 'Completed' AND customer_id IS NOT NULL),
f AS (SELECT customer_id, min(order_date) AS first FROM o GROUP BY 1),
g AS (SELECT f.customer_id, f.first, count(*) FILTER (o.order_date < f.first + 7) AS early,
             count(*) FILTER (o.order_date BETWEEN f.first + 7 AND f.first + 14 AND o.order_date <= DATE '2025-12-31') AS back
      FROM f JOIN o USING (customer_id) GROUP BY 1, 2),
c AS (SELECT DISTINCT customer_id, email FROM dim_customers
      WHERE contains(email, '@') AND contains(string_split(email, '@')[-1], '.'))
SELECT g.customer_id, c.email, first AS first_order_date, first + 7 AS offer_date, first + 14 AS expiry_date,
       CASE WHEN back > 0 THEN 'returned' WHEN first + 14 <= DATE '2025-12-31' THEN 'not returned' ELSE 'open' END AS outcome
FROM g JOIN c USING (customer_id) WHERE early = 1 AND first + 7 <= DATE '2025-12-31'
