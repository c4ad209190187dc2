-- The flat export with fixed signs, profit, margin, month and IQR outlier flag.
WITH f AS (
    SELECT order_id,
           CASE WHEN regexp_matches(order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(order_date, '%Y-%m-%d')::DATE END AS order_date,
           region, category, product_name, abs(quantity) AS quantity, unit_price, line_cost,
           round(CAST(unit_price AS DECIMAL(38,10)) * abs(quantity), 2)::DOUBLE AS line_total
    FROM flat_transactions
),
g AS (SELECT *, round(CAST(line_total AS DECIMAL(38,10)) - CAST(line_cost AS DECIMAL(38,10)), 2)::DOUBLE AS profit FROM f),
q AS (SELECT quantile_cont(line_total, 0.25) AS q1, quantile_cont(line_total, 0.75) AS q3 FROM g)
SELECT order_id, order_date, region, category, product_name, quantity, unit_price, line_cost, line_total, profit,
       CASE WHEN line_total = 0 THEN NULL ELSE round(CAST(profit AS DECIMAL(38,10)) / CAST(line_total AS DECIMAL(38,10)) * 100, 1)::DOUBLE END AS profit_margin_pct,
       strftime(order_date, '%Y-%m') AS order_month,
       line_total > q3 + 1.5 * (q3 - q1) AS is_outlier
FROM g, q
