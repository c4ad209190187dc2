-- Per-store orders, completed revenue, order value, problem rate, shipping and sales density.
WITH o AS (SELECT DISTINCT * FROM fact_orders),
s AS (SELECT store_id, store_type FROM dim_stores),
ot AS (SELECT o.*, s.store_type FROM o LEFT JOIN s USING (store_id)),
med AS (SELECT store_type, median(shipping_cost::DOUBLE) AS m FROM ot
        WHERE store_type IS NOT NULL AND shipping_cost IS NOT NULL GROUP BY 1),
co AS (SELECT ot.order_id, ot.store_id, ot.order_status,
              coalesce(ot.shipping_cost::DECIMAL(9,3), round(med.m, 3)::DECIMAL(9,3)) AS ship
       FROM ot LEFT JOIN med USING (store_type)),
l AS (SELECT order_id, sum(abs(quantity) * unit_price) AS rev FROM (SELECT DISTINCT * FROM fact_order_items) GROUP BY 1),
g AS (SELECT co.store_id, count(*) AS orders,
             count(*) FILTER (WHERE order_status = 'Completed') AS done,
             coalesce(sum(l.rev) FILTER (WHERE order_status = 'Completed'), 0) AS rev,
             count(*) FILTER (WHERE order_status IN ('Cancelled', 'Refunded')) AS problem,
             sum(ship) FILTER (WHERE order_status = 'Completed') AS ship
      FROM co LEFT JOIN l USING (order_id) GROUP BY 1)
SELECT st.store_id, st.store_type, st.region, coalesce(g.orders, 0)::BIGINT AS orders,
       coalesce(g.done, 0)::BIGINT AS completed_orders, CAST(coalesce(g.rev, 0) AS DECIMAL(22,2)) AS revenue,
       CASE WHEN coalesce(g.done, 0) = 0 THEN NULL ELSE
         (((2 * CAST(g.rev * 100 AS HUGEINT) * 100 + g.done * 100) // (2 * g.done * 100)) / 100.0) END::DOUBLE AS avg_order_value,
       CASE WHEN coalesce(g.orders, 0) = 0 THEN NULL ELSE (((2 * g.problem * 1000 + g.orders) // (2 * g.orders)) / 10.0) END::DOUBLE AS problem_rate_pct,
       CAST(g.ship AS DECIMAL(22,3)) AS shipping_cost,
       CASE WHEN st.square_footage IS NULL OR st.square_footage = 0 THEN NULL ELSE
         (((2 * CAST(coalesce(g.rev, 0) * 100 AS HUGEINT) * 100 + st.square_footage * 100) // (2 * st.square_footage * 100)) / 100.0) END::DOUBLE AS revenue_per_sqft
FROM dim_stores st LEFT JOIN g USING (store_id)
