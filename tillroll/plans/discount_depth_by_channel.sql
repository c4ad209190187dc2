-- Share of completed orders with a discount, and the mean discount, per acquisition channel.
WITH o AS (SELECT DISTINCT order_id, customer_id, order_status, abs(discount_amount) AS d FROM fact_orders
           WHERE order_status = 'Completed' AND discount_amount IS NOT NULL),
c AS (SELECT DISTINCT customer_id, acquisition_channel FROM dim_customers),
g AS (SELECT c.acquisition_channel, count(*) AS orders, count(*) FILTER (WHERE d > 0) AS disc,
             CAST(coalesce(sum(d), 0) * 100 AS HUGEINT) AS cents
      FROM o LEFT JOIN c ON c.customer_id = o.customer_id GROUP BY 1)
SELECT acquisition_channel, orders::BIGINT AS orders, disc::BIGINT AS discounted_orders,
       (((2 * disc * 1000 + orders) // (2 * orders)) / 10.0)::DOUBLE AS discounted_pct,
       CASE WHEN disc = 0 THEN NULL ELSE (((2 * cents * 100 + disc * 100) // (2 * disc * 100)) / 100.0) END::DOUBLE AS avg_discount
FROM g
