-- Revenue per month and category against the same calendar month a year earlier.
WITH o AS (SELECT DISTINCT * FROM fact_orders WHERE order_date <= DATE '2025-12-31'),
l AS (SELECT DISTINCT * FROM fact_order_items),
p AS (SELECT DISTINCT product_id, category FROM dim_products),
m AS (
    SELECT date_trunc('month', o.order_date)::DATE AS mo, p.category, sum(abs(l.quantity) * l.unit_price) AS rev
    FROM l JOIN o USING (order_id) JOIN p USING (product_id) GROUP BY 1, 2
),
keys AS (
    SELECT mo, category FROM m
    UNION
    SELECT (mo + INTERVAL 1 YEAR)::DATE, category FROM m WHERE mo + INTERVAL 1 YEAR <= DATE '2025-12-01'
)
SELECT strftime(k.mo, '%Y-%m') AS year_month, k.category,
       CAST(coalesce(c.rev, 0) AS DECIMAL(22,2)) AS revenue,
       CAST(ly.rev AS DECIMAL(22,2)) AS revenue_last_year,
       CASE WHEN ly.rev IS NULL OR ly.rev = 0 THEN NULL ELSE (coalesce(c.rev, 0) - ly.rev)::DOUBLE / ly.rev::DOUBLE END AS yoy_change
FROM keys k
LEFT JOIN m c ON c.mo = k.mo AND c.category = k.category
LEFT JOIN m ly ON ly.mo = (k.mo - INTERVAL 1 YEAR)::DATE AND ly.category = k.category
