-- Completed revenue per year with growth on the previous calendar year.
WITH o AS (SELECT DISTINCT * FROM fact_orders WHERE order_status = 'Completed'),
l AS (SELECT DISTINCT * FROM fact_order_items),
y AS (
    SELECT year(o.order_date) AS order_year, sum(abs(l.quantity) * l.unit_price) AS rev
    FROM l JOIN o USING (order_id) GROUP BY 1
),
j AS (
    SELECT y.order_year, y.rev, p.rev AS prev,
           CAST((y.rev - p.rev) * 100 AS HUGEINT) * 100 AS n, CAST(p.rev * 100 AS HUGEINT) AS d
    FROM y LEFT JOIN y p ON p.order_year = y.order_year - 1
)
SELECT order_year::INTEGER AS order_year, CAST(round(rev, 0) AS DECIMAL(22,0)) AS revenue,
       CASE WHEN d IS NULL OR d = 0 THEN NULL ELSE (sign(n) * ((2 * abs(n) * 10 + d) // (2 * d)) / 10.0) END::DOUBLE AS growth_pct
FROM j
