-- Daily orders against a seasonal baseline scaled to the same total.
WITH o AS (SELECT DISTINCT order_id, order_date FROM fact_orders
           WHERE order_date BETWEEN DATE '2022-01-01' AND DATE '2025-12-31'),
a AS (SELECT order_date, count(*) AS n FROM o GROUP BY 1),
days AS (SELECT unnest(generate_series(DATE '2022-01-01', DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS order_date),
f AS (
    SELECT d.order_date, coalesce(a.n, 0) AS actual,
           (CASE WHEN month(d.order_date) IN (11, 12) THEN 2.4 WHEN month(d.order_date) = 7 THEN 0.7
                 WHEN month(d.order_date) = 1 THEN 0.8 ELSE 1.0 END)::DOUBLE
           * (1.0::DOUBLE + 0.12::DOUBLE * (d.order_date - DATE '2022-01-01')::DOUBLE / 365.25::DOUBLE)
           * (CASE WHEN isodow(d.order_date) IN (5, 6) THEN 1.3 ELSE 1.0 END)::DOUBLE AS factor
    FROM days d LEFT JOIN a USING (order_date)
),
b AS (SELECT sum(actual)::DOUBLE / sum(factor) AS base FROM f)
SELECT order_date, actual::BIGINT AS actual_orders, factor, base * factor AS expected_orders,
       CASE WHEN base * factor = 0 THEN NULL ELSE actual / (base * factor) END AS ratio
FROM f, b
