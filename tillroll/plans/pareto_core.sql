-- Smallest set of top products reaching 80% of revenue, and its catalog share.
WITH o AS (SELECT DISTINCT order_id FROM fact_orders),
l AS (SELECT DISTINCT * FROM fact_order_items),
p AS (SELECT DISTINCT product_id FROM dim_products),
g AS (SELECT l.product_id, sum(abs(l.quantity) * l.unit_price) AS rev
      FROM l JOIN o USING (order_id) JOIN p USING (product_id) GROUP BY 1),
r AS (SELECT product_id, rev,
             sum(rev) OVER (ORDER BY rev DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before,
             sum(rev) OVER () AS total
      FROM g),
k AS (SELECT count(*) FILTER (WHERE coalesce(before, 0) < 0.8 * total) AS core,
             sum(rev) FILTER (WHERE coalesce(before, 0) < 0.8 * total) AS core_rev, sum(rev) AS total
      FROM r),
cat AS (SELECT count(DISTINCT product_id) AS catalog FROM dim_products)
SELECT core::BIGINT AS core_products, catalog::BIGINT AS catalog_products,
       (((2 * core * 1000 + catalog) // (2 * catalog)) / 10.0)::DOUBLE AS core_pct_of_catalog,
       (((2 * CAST(core_rev * 100 AS HUGEINT) * 1000 + CAST(total * 100 AS HUGEINT)) // (2 * CAST(total * 100 AS HUGEINT))) / 10.0)::DOUBLE AS core_revenue_pct,
       0.8::DOUBLE AS threshold
FROM k, cat
