-- Completed revenue and orders per month and store type, with share of the month.
WITH o AS (SELECT DISTINCT * FROM fact_orders WHERE order_status = 'Completed'),
l AS (SELECT order_id, sum(abs(quantity) * unit_price) AS rev FROM (SELECT DISTINCT * FROM fact_order_items) GROUP BY 1),
g AS (SELECT strftime(o.order_date, '%Y-%m') AS order_month, s.store_type, sum(l.rev) AS rev, count(*) AS orders
      FROM o JOIN l USING (order_id) LEFT JOIN dim_stores s USING (store_id) GROUP BY 1, 2),
w AS (SELECT *, CAST(sum(rev) OVER (PARTITION BY order_month) * 100 AS HUGEINT) AS d FROM g)
SELECT order_month, store_type, CAST(rev AS DECIMAL(22,2)) AS revenue, orders::BIGINT AS orders,
       CASE WHEN d = 0 THEN NULL ELSE (((2 * CAST(rev * 100 AS HUGEINT) * 1000 + d) // (2 * d)) / 10.0) END::DOUBLE AS pct_of_month
FROM w
