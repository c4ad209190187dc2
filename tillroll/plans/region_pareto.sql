-- Completed revenue by customer region with rank and running share.
WITH o AS (SELECT DISTINCT * FROM fact_orders WHERE order_status = 'Completed'),
l AS (SELECT DISTINCT * FROM fact_order_items),
c AS (SELECT DISTINCT customer_id, region FROM dim_customers),
r AS (SELECT c.region, sum(abs(l.quantity) * l.unit_price) AS rev
      FROM l JOIN o USING (order_id) JOIN c USING (customer_id) GROUP BY 1),
w AS (SELECT region, rev, rank() OVER (ORDER BY rev DESC) AS rk,
             CAST(sum(rev) OVER (ORDER BY rev DESC, region ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) * 100 AS HUGEINT) AS run,
             CAST(sum(rev) OVER () * 100 AS HUGEINT) AS d
      FROM r)
SELECT region, CAST(rev AS DECIMAL(22,2)) AS revenue, rk::INTEGER AS region_rank,
       CASE WHEN d = 0 THEN NULL ELSE (((2 * run * 1000 + d) // (2 * d)) / 10.0) END::DOUBLE AS cumulative_pct_of_total_revenue
FROM w
