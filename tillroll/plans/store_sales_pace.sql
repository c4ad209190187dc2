-- Revenue per store and day against 364 days earlier, and the year to date against a year earlier.
WITH d AS (SELECT CAST(unnest(generate_series(DATE '2022-01-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS day),
o AS (SELECT DISTINCT order_id, store_id, order_date FROM fact_orders),
l AS (SELECT DISTINCT * FROM fact_order_items),
s AS (SELECT store_id, order_date, sum(abs(quantity) * unit_price) AS rev FROM l JOIN o USING (order_id) GROUP BY 1, 2),
g AS (SELECT t.store_id, d.day, coalesce(s.rev, 0) AS rev FROM (SELECT DISTINCT store_id FROM dim_stores) t CROSS JOIN d
      LEFT JOIN s ON s.store_id = t.store_id AND s.order_date = d.day),
y AS (SELECT *, sum(rev) OVER (PARTITION BY store_id, year(day) ORDER BY day) AS ytd FROM g)
SELECT y.store_id, y.day AS sale_date, CAST(y.rev AS DECIMAL(22,2)) AS revenue, CAST(w.rev AS DECIMAL(22,2)) AS revenue_364_days_earlier,
       CAST(y.ytd AS DECIMAL(22,2)) AS revenue_ytd, CAST(b.ytd AS DECIMAL(22,2)) AS revenue_ytd_last_year,
       (y.ytd - b.ytd)::DOUBLE / nullif(b.ytd, 0)::DOUBLE AS ytd_growth
FROM y LEFT JOIN g w ON w.store_id = y.store_id AND w.day = y.day - 364
LEFT JOIN y b ON b.store_id = y.store_id AND b.day = CAST(y.day - INTERVAL 1 YEAR AS DATE)
