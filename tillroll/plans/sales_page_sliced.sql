-- The five visuals of the sales page for two brands, one store and two payment methods.
WITH o AS (SELECT DISTINCT order_id, order_date, customer_id, abs(discount_amount) AS disc FROM fact_orders
           WHERE order_status = 'Completed' AND store_id = 1034 AND payment_method IN ('Card', 'Wallet')),
l AS (SELECT DISTINCT * FROM fact_order_items),
p AS (SELECT DISTINCT product_id, category FROM dim_products WHERE brand IN ('Norrvik', 'Lumora')),
c AS (SELECT DISTINCT customer_id, region FROM dim_customers),
x AS (SELECT o.order_date, p.product_id, p.category, c.region,
             CASE WHEN disc = 0 THEN 'No Discount' WHEN disc < 10 THEN 'Low (< $10)' WHEN disc < 20 THEN 'Medium ($10-$20)'
                  WHEN disc >= 20 THEN 'High (>$20)' END AS tier,
             abs(quantity) AS units, abs(quantity) * unit_price AS rev, abs(quantity) * unit_cost AS cost
      FROM l JOIN o USING (order_id) JOIN p USING (product_id) LEFT JOIN c ON c.customer_id = o.customer_id),
v AS (SELECT 'sales_trend' AS visual, CAST(order_date AS VARCHAR) AS item, NULL AS detail, rev, cost, units FROM x
      UNION ALL SELECT 'product_performance', category, CAST(product_id AS VARCHAR), rev, cost, units FROM x
      UNION ALL SELECT 'category_share', strftime(order_date, '%Y-%m'), category, rev, cost, units FROM x
      UNION ALL SELECT 'regional_performance', region, NULL, rev, cost, units FROM x
      UNION ALL SELECT 'discount_impact', tier, NULL, rev, cost, units FROM x),
g AS (SELECT visual, item, detail, sum(rev) AS rev, sum(rev - cost) AS profit, sum(units) AS units FROM v GROUP BY ALL)
SELECT visual, item, detail, CAST(rev AS DECIMAL(22,2)) AS revenue, units::BIGINT AS units,
       CASE WHEN rev = 0 THEN NULL ELSE sign(profit) * ((2 * abs(CAST(profit * 100 AS HUGEINT)) * 1000 + CAST(rev * 100 AS HUGEINT)) // (2 * CAST(rev * 100 AS HUGEINT))) / 10.0 END::DOUBLE AS margin_pct
FROM g
