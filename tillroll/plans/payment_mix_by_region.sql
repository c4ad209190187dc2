-- Completed revenue by payment method within each customer region, with its share of the region.
WITH o AS (SELECT DISTINCT * FROM fact_orders WHERE order_status = 'Completed'),
l AS (SELECT DISTINCT * FROM fact_order_items),
c AS (SELECT DISTINCT customer_id, region FROM dim_customers),
r AS (SELECT c.region, o.payment_method, sum(abs(l.quantity) * l.unit_price) AS rev
      FROM l JOIN o USING (order_id) JOIN c USING (customer_id) GROUP BY ALL),
w AS (SELECT *, CAST(rev * 100 AS HUGEINT) AS n, CAST(sum(rev) OVER (PARTITION BY region) * 100 AS HUGEINT) AS d FROM r)
SELECT region, payment_method, CAST(rev AS DECIMAL(22,2)) AS revenue,
       CASE WHEN d = 0 THEN NULL ELSE (((2 * n * 1000 + d) // (2 * d)) / 10.0) END::DOUBLE AS pct_of_region
FROM w
