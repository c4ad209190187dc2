-- Monthly business review over completed orders, with problem rate over all orders.
WITH o AS (SELECT DISTINCT * FROM fact_orders),
s AS (SELECT store_id, store_type FROM dim_stores),
ot AS (SELECT o.*, s.store_type FROM o LEFT JOIN s USING (store_id)),
med AS (SELECT store_type, median(shipping_cost::DOUBLE) AS m FROM ot
        WHERE store_type IS NOT NULL AND shipping_cost IS NOT NULL GROUP BY 1),
co AS (SELECT ot.*, coalesce(ot.shipping_cost::DECIMAL(9,3), round(med.m, 3)::DECIMAL(9,3)) AS ship
       FROM ot LEFT JOIN med USING (store_type)),
l AS (SELECT order_id, sum(abs(quantity) * unit_price) AS rev, sum(abs(quantity) * unit_cost) AS cost
      FROM (SELECT DISTINCT * FROM fact_order_items) GROUP BY 1),
firsts AS (SELECT customer_id, strftime(min(order_date), '%Y-%m') AS fm FROM o
           WHERE order_status = 'Completed' AND customer_id IS NOT NULL GROUP BY 1),
x AS (SELECT strftime(co.order_date, '%Y-%m') AS m, co.*, l.rev, l.cost FROM co LEFT JOIN l USING (order_id)
      WHERE co.order_date <= DATE '2025-12-31'),
g AS (SELECT m, coalesce(sum(rev) FILTER (WHERE order_status = 'Completed'), 0) AS rev,
             coalesce(sum(rev - cost) FILTER (WHERE order_status = 'Completed'), 0) AS profit,
             count(*) FILTER (WHERE order_status = 'Completed') AS done,
             coalesce(sum(ship) FILTER (WHERE order_status = 'Completed'), 0) AS ship,
             count(DISTINCT customer_id) FILTER (WHERE order_status = 'Completed') AS active,
             count(*) FILTER (WHERE order_status IN ('Cancelled', 'Refunded')) AS problem,
             count(*) AS n
      FROM x GROUP BY 1),
nc AS (SELECT fm AS m, count(*) AS new_c FROM firsts GROUP BY 1)
SELECT g.m AS order_month, CAST(rev AS DECIMAL(22,2)) AS revenue, CAST(profit AS DECIMAL(23,2)) AS profit,
       CASE WHEN rev = 0 THEN NULL ELSE (sign(profit) * ((2 * abs(CAST(profit * 100 AS HUGEINT)) * 1000 + CAST(rev * 100 AS HUGEINT)) // (2 * CAST(rev * 100 AS HUGEINT))) / 10.0) END::DOUBLE AS margin_pct,
       done::BIGINT AS completed_orders,
       CASE WHEN done = 0 THEN NULL ELSE (((2 * CAST(rev * 100 AS HUGEINT) * 100 + done * 100) // (2 * done * 100)) / 100.0) END::DOUBLE AS avg_order_value,
       active::BIGINT AS active_customers, coalesce(nc.new_c, 0)::BIGINT AS new_customers,
       CASE WHEN rev = 0 THEN NULL ELSE (((2 * CAST(ship * 1000 AS HUGEINT) * 10000 + CAST(rev * 1000 AS HUGEINT)) // (2 * CAST(rev * 1000 AS HUGEINT))) / 100.0) END::DOUBLE AS shipping_pct_of_revenue,
       (((2 * problem * 1000 + n) // (2 * n)) / 10.0)::DOUBLE AS problem_rate_pct
FROM g LEFT JOIN nc USING (m)
