-- IQR bounds of cleaned line totals.
WITH l AS (SELECT (abs(quantity) * unit_price)::DOUBLE AS t FROM (SELECT DISTINCT * FROM fact_order_items)),
q AS (SELECT count(*) AS n, quantile_cont(t, 0.25) AS q1, quantile_cont(t, 0.75) AS q3 FROM l)
SELECT n::BIGINT AS lines, q1, q3, q3 - q1 AS iqr, greatest(q1 - 1.5 * (q3 - q1), 0) AS lower_bound,
       q3 + 1.5 * (q3 - q1) AS upper_bound
FROM q
