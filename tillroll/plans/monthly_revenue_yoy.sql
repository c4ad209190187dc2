-- Monthly completed revenue with growth on the month twelve rows earlier.
WITH orders AS (
    SELECT DISTINCT * FROM fact_orders
),
lines AS (
    SELECT DISTINCT * FROM fact_order_items
),
clean AS (
    SELECT l.order_id,
           abs(l.quantity) * l.unit_price AS line_total,
           abs(l.quantity) * l.unit_cost AS line_cost,
           strftime(o.order_date, '%Y-%m') AS ym
    FROM lines l JOIN orders o USING (order_id)
    WHERE o.order_status = 'Completed'
),
m AS (
    SELECT ym,
           sum(line_total) AS revenue,
           sum(line_total - line_cost) AS profit,
           count(DISTINCT order_id) AS orders
    FROM clean GROUP BY ym
),
w AS (
    SELECT *, lag(revenue, 12) OVER (ORDER BY ym) AS prev FROM m
)
SELECT ym AS year_month,
       CAST(revenue AS DECIMAL(22,2)) AS revenue,
       CAST(profit AS DECIMAL(23,2)) AS gross_profit,
       CASE WHEN revenue = 0 THEN NULL ELSE
         sign(profit) * ((2 * abs(CAST(profit * 100 AS HUGEINT)) * 100 * 10 + CAST(revenue * 100 AS HUGEINT))
                         // (2 * CAST(revenue * 100 AS HUGEINT))) / 10.0 END::DOUBLE AS gross_margin_pct,
       orders::BIGINT AS order_count,
       CAST(prev AS DECIMAL(22,2)) AS revenue_same_month_last_year,
       CASE WHEN prev IS NULL OR prev = 0 THEN NULL ELSE
         sign(revenue - prev) * ((2 * abs(CAST((revenue - prev) * 100 AS HUGEINT)) * 100 * 10 + CAST(prev * 100 AS HUGEINT))
                                 // (2 * CAST(prev * 100 AS HUGEINT))) / 10.0 END::DOUBLE AS yoy_growth_pct
FROM w
ORDER BY year_month
