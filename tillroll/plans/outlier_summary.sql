-- Outlier line counts and shares, in all and per type.
WITH l AS (SELECT abs(quantity) AS quantity, (abs(quantity) * unit_price)::DOUBLE AS t FROM (SELECT DISTINCT * FROM fact_order_items)),
q AS (SELECT count(*) AS n, quantile_cont(t, 0.25) AS q1, quantile_cont(t, 0.75) AS q3 FROM l),
o AS (SELECT l.quantity FROM l, q WHERE l.t > q.q3 + 1.5 * (q.q3 - q.q1)),
c AS (SELECT 'All' AS outlier_type, (SELECT count(*) FROM o) AS k
      UNION ALL SELECT 'Legitimate Bulk Order', (SELECT count(*) FROM o WHERE quantity >= 20)
      UNION ALL SELECT 'Investigate: Possible Data Error', (SELECT count(*) FROM o WHERE quantity < 20))
SELECT outlier_type, k::BIGINT AS lines, (((2 * k * 10000 + n) // (2 * n)) / 100.0)::DOUBLE AS pct_of_lines
FROM c, q
