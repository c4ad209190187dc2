-- Retention per offset pooled over cohorts old enough to reach it.
WITH o AS (SELECT DISTINCT order_id, customer_id, order_date FROM fact_orders
           WHERE order_status = 'Completed' AND customer_id IS NOT NULL AND order_date <= DATE '2025-12-31'),
cm AS (SELECT DISTINCT customer_id, year(order_date) * 12 + month(order_date) - 1 AS mi FROM o),
f AS (SELECT customer_id, min(mi) AS c FROM cm GROUP BY 1),
cnt AS (SELECT f.c, cm.mi - f.c AS k, count(*) AS a FROM cm JOIN f USING (customer_id) GROUP BY 1, 2),
last AS (SELECT max(mi) AS lm FROM cm),
sizes AS (SELECT c, a AS size FROM cnt WHERE k = 0),
ks AS (SELECT unnest(range(0, 7)) AS k),
g AS (SELECT ks.k, count(s.c) AS cohorts, coalesce(sum(s.size), 0) AS base, coalesce(sum(coalesce(cnt.a, 0)), 0) AS active
      FROM ks CROSS JOIN last LEFT JOIN sizes s ON s.c + ks.k <= last.lm
      LEFT JOIN cnt ON cnt.c = s.c AND cnt.k = ks.k
      GROUP BY ks.k)
SELECT k::INTEGER AS months_since_first_purchase, cohorts::BIGINT AS cohorts, base::BIGINT AS base_customers,
       active::BIGINT AS active_customers,
       CASE WHEN base = 0 THEN NULL ELSE ((2 * active * 10000 + base) // (2 * base)) / 100.0 END::DOUBLE AS retention_pct
FROM g
