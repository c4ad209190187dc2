-- Completed revenue by customer tenure at the time of the order.
WITH o AS (SELECT DISTINCT * FROM fact_orders WHERE order_status = 'Completed'),
l AS (SELECT order_id, sum(abs(quantity) * unit_price) AS rev, count(*) AS n FROM (SELECT DISTINCT * FROM fact_order_items) GROUP BY 1),
c AS (SELECT DISTINCT customer_id, signup_date FROM dim_customers),
x AS (SELECT CASE WHEN c.signup_date IS NULL THEN 'unknown customer'
                  WHEN o.order_date - c.signup_date < 0 THEN 'before signup'
                  WHEN o.order_date - c.signup_date <= 90 THEN '0-90 days'
                  WHEN o.order_date - c.signup_date <= 365 THEN '91-365 days'
                  ELSE '366+ days' END AS band, l.rev, l.n
      FROM o JOIN l USING (order_id) LEFT JOIN c ON c.customer_id = o.customer_id),
g AS (SELECT band, count(*) AS orders, sum(n) AS lines, sum(rev) AS rev FROM x GROUP BY 1),
t AS (SELECT CAST(sum(rev) * 100 AS HUGEINT) AS d FROM g)
SELECT band AS tenure_band, orders::BIGINT AS orders, lines::BIGINT AS lines, CAST(rev AS DECIMAL(22,2)) AS revenue,
       (((2 * CAST(rev * 100 AS HUGEINT) * 1000 + d) // (2 * d)) / 10.0)::DOUBLE AS pct_of_revenue
FROM g, t
