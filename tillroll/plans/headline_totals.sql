-- Headline completed revenue, profit and margin.
WITH o AS (SELECT DISTINCT * FROM fact_orders WHERE order_status = 'Completed'),
l AS (SELECT DISTINCT * FROM fact_order_items),
t AS (
    SELECT sum(abs(l.quantity) * l.unit_price) AS rev,
           sum(abs(l.quantity) * (l.unit_price - l.unit_cost)) AS profit,
           count(DISTINCT o.order_id) AS orders, count(*) AS lines
    FROM l JOIN o USING (order_id)
),
c AS (SELECT *, CAST(profit * 100 AS HUGEINT) * 100 AS n, CAST(rev * 100 AS HUGEINT) AS d FROM t)
SELECT CAST(rev AS DECIMAL(22,2)) AS total_revenue, CAST(profit AS DECIMAL(23,2)) AS total_profit,
       CASE WHEN d = 0 OR d IS NULL THEN NULL ELSE (sign(n) * ((2 * abs(n) * 10 + d) // (2 * d)) / 10.0) END::DOUBLE AS margin_pct,
       orders::BIGINT AS orders, lines::BIGINT AS lines
FROM c
