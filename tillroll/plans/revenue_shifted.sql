-- Quarterly revenue (all statuses), the previous quarter, and the change.
WITH o AS (SELECT DISTINCT * FROM fact_orders WHERE order_date <= DATE '2025-12-31'),
l AS (SELECT DISTINCT * FROM fact_order_items),
q AS (
    SELECT date_trunc('quarter', o.order_date)::DATE AS qs, sum(abs(l.quantity) * l.unit_price) AS rev
    FROM l JOIN o USING (order_id) GROUP BY 1
),
b AS (SELECT min(year(order_date)) AS y0, max(year(order_date)) AS y1 FROM o),
cal AS (
    SELECT unnest(generate_series(make_date(y0, 1, 1), make_date(y1, 10, 1), INTERVAL 3 MONTH))::DATE AS qs FROM b
),
j AS (SELECT cal.qs, coalesce(q.rev, 0) AS rev FROM cal LEFT JOIN q USING (qs)),
k AS (SELECT qs, rev, lag(rev) OVER (ORDER BY qs) AS prev FROM j)
SELECT year(qs) || '-Q' || quarter(qs) AS year_quarter, CAST(rev AS DECIMAL(22,2)) AS revenue,
       CAST(prev AS DECIMAL(22,2)) AS revenue_previous_quarter,
       CASE WHEN prev IS NULL OR prev = 0 THEN NULL ELSE (rev - prev)::DOUBLE / prev::DOUBLE END AS change
FROM k
