-- Friday/Saturday completed orders against Monday-Thursday.
WITH o AS (SELECT DISTINCT order_id, order_date FROM fact_orders WHERE order_status = 'Completed'),
t AS (SELECT count(*) FILTER (WHERE isodow(order_date) IN (5, 6)) / 2.0 AS peak,
             count(*) FILTER (WHERE isodow(order_date) IN (1, 2, 3, 4)) / 4.0 AS wk
      FROM o)
SELECT peak::DOUBLE AS peak_mean, wk::DOUBLE AS weekday_mean,
       CASE WHEN wk = 0 THEN NULL ELSE peak / wk - 1 END::DOUBLE AS lift
FROM t
