-- Products entering or leaving the 80% revenue core between calendar quarters.
WITH o AS (SELECT DISTINCT order_id, order_date FROM fact_orders WHERE order_date <= DATE '2025-12-31'),
l AS (SELECT DISTINCT * FROM fact_order_items),
p AS (SELECT DISTINCT product_id FROM dim_products),
g AS (SELECT year(o.order_date) * 4 + quarter(o.order_date) - 1 AS qi, l.product_id,
             sum(abs(l.quantity) * l.unit_price) AS rev
      FROM l JOIN o USING (order_id) JOIN p USING (product_id) GROUP BY 1, 2),
r AS (SELECT qi, product_id, rev,
             coalesce(sum(rev) OVER (PARTITION BY qi ORDER BY rev DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
               < 0.8 * sum(rev) OVER (PARTITION BY qi) AS core
      FROM g),
b AS (SELECT min(qi) AS q0, max(qi) AS q1 FROM g),
keys AS (SELECT qi, product_id FROM r UNION SELECT qi + 1, product_id FROM r),
x AS (SELECT k.qi, k.product_id, coalesce(c.core, false) AS now_core, coalesce(pv.core, false) AS was_core,
             coalesce(c.rev, 0) AS rev, coalesce(pv.rev, 0) AS prev
      FROM keys k
      LEFT JOIN r c ON c.qi = k.qi AND c.product_id = k.product_id
      LEFT JOIN r pv ON pv.qi = k.qi - 1 AND pv.product_id = k.product_id, b
      WHERE k.qi > b.q0 AND k.qi <= b.q1)
SELECT (qi // 4) || '-Q' || (qi % 4 + 1) AS year_quarter, product_id,
       CASE WHEN now_core THEN 'entered core' ELSE 'left core' END AS movement,
       CAST(rev AS DECIMAL(22,2)) AS revenue, CAST(prev AS DECIMAL(22,2)) AS previous_revenue
FROM x WHERE now_core <> was_core
