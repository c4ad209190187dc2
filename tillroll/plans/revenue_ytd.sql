-- Monthly revenue (all statuses) and year-to-date revenue over whole calendar years.
WITH o AS (SELECT DISTINCT * FROM fact_orders WHERE order_date <= DATE '2025-12-31'),
l AS (SELECT DISTINCT * FROM fact_order_items),
m AS (
    SELECT date_trunc('month', o.order_date)::DATE AS mo, sum(abs(l.quantity) * l.unit_price) AS rev
    FROM l JOIN o USING (order_id) GROUP BY 1
),
b AS (SELECT min(year(order_date)) AS y0, max(year(order_date)) AS y1 FROM o),
cal AS (
    SELECT unnest(generate_series(make_date(y0, 1, 1), make_date(y1, 12, 1), INTERVAL 1 MONTH))::DATE AS mo FROM b
),
j AS (SELECT cal.mo, coalesce(m.rev, 0) AS rev FROM cal LEFT JOIN m USING (mo))
SELECT strftime(mo, '%Y-%m') AS year_month, CAST(rev AS DECIMAL(22,2)) AS revenue,
       CAST(sum(rev) OVER (PARTITION BY year(mo) ORDER BY mo) AS DECIMAL(22,2)) AS revenue_ytd
FROM j
