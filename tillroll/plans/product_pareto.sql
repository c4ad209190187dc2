-- Top fifty products by revenue (all statuses) with running share of all product revenue.
WITH o AS (SELECT DISTINCT order_id FROM fact_orders),
l AS (SELECT DISTINCT * FROM fact_order_items),
p AS (SELECT DISTINCT product_id, product_name FROM dim_products),
g AS (SELECT l.product_id, sum(abs(l.quantity) * l.unit_price) AS rev
      FROM l JOIN o USING (order_id) JOIN p USING (product_id) GROUP BY 1),
r AS (SELECT product_id, rev, row_number() OVER (ORDER BY rev DESC, product_id) AS rk,
             CAST(sum(rev) OVER (ORDER BY rev DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) * 100 AS HUGEINT) AS run,
             CAST(sum(rev) OVER () * 100 AS HUGEINT) AS d
      FROM g)
SELECT r.product_id, p.product_name, CAST(rev AS DECIMAL(22,2)) AS revenue, rk::INTEGER AS product_rank,
       (((2 * run * 1000 + d) // (2 * d)) / 10.0)::DOUBLE AS cumulative_pct
FROM r JOIN p USING (product_id) WHERE rk <= 50
