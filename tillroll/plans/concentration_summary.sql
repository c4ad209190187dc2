-- Top region, top-two share, and the top category with revenue and share.
WITH o AS (SELECT DISTINCT * FROM fact_orders WHERE order_status = 'Completed'),
l AS (SELECT DISTINCT * FROM fact_order_items),
c AS (SELECT DISTINCT customer_id, region FROM dim_customers),
p AS (SELECT DISTINCT product_id, category FROM dim_products),
r AS (SELECT c.region, sum(abs(l.quantity) * l.unit_price) AS rev
      FROM l JOIN o USING (order_id) JOIN c USING (customer_id) WHERE c.region IS NOT NULL GROUP BY 1),
rr AS (SELECT region, rev, row_number() OVER (ORDER BY rev DESC, region) AS i, sum(rev) OVER () AS t FROM r),
k AS (SELECT p.category, sum(abs(l.quantity) * l.unit_price) AS rev
      FROM l JOIN o USING (order_id) JOIN p USING (product_id) GROUP BY 1),
kk AS (SELECT category, rev, row_number() OVER (ORDER BY rev DESC, category) AS i, sum(rev) OVER () AS t FROM k),
a AS (SELECT max(CASE WHEN i = 1 THEN region END) AS top_region,
             CAST(max(CASE WHEN i = 1 THEN rev END) * 100 AS HUGEINT) AS r1,
             CAST(sum(CASE WHEN i <= 2 THEN rev END) * 100 AS HUGEINT) AS r2,
             CAST(max(t) * 100 AS HUGEINT) AS rt FROM rr),
b AS (SELECT max(CASE WHEN i = 1 THEN category END) AS top_category,
             max(CASE WHEN i = 1 THEN rev END) AS crev,
             CAST(max(t) * 100 AS HUGEINT) AS ct FROM kk)
SELECT top_region,
       (((2 * r1 * 1000 + rt) // (2 * rt)) / 10.0)::DOUBLE AS top_region_pct,
       (((2 * r2 * 1000 + rt) // (2 * rt)) / 10.0)::DOUBLE AS top_two_region_pct,
       top_category, CAST(crev AS DECIMAL(22,2)) AS top_category_revenue,
       (((2 * CAST(crev * 100 AS HUGEINT) * 1000 + ct) // (2 * ct)) / 10.0)::DOUBLE AS top_category_pct
FROM a, b
