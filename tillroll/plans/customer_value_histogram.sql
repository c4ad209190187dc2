-- Customer value capped at the 99th percentile in forty equal bins.
WITH o AS (SELECT DISTINCT * FROM fact_orders WHERE order_status = 'Completed' AND customer_id IS NOT NULL),
l AS (SELECT DISTINCT * FROM fact_order_items),
v AS (SELECT o.customer_id, sum(abs(l.quantity) * l.unit_price)::DOUBLE AS mon FROM l JOIN o USING (order_id) GROUP BY 1),
s AS (SELECT median(mon) AS med, quantile_cont(mon, 0.99) AS cap, min(mon) AS mn FROM v),
e AS (SELECT med, cap, CASE WHEN cap = mn THEN mn - 0.5 ELSE mn END AS lo,
             CASE WHEN cap = mn THEN mn + 0.5 ELSE cap END AS hi FROM s),
w AS (SELECT *, (hi - lo) / 40 AS wd FROM e),
b AS (SELECT least(greatest(floor((least(mon, cap) - lo) / wd)::INTEGER + 1, 1), 40) AS bin FROM v, w),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY 1),
bins AS (SELECT unnest(range(1, 41)) AS bin)
SELECT bins.bin::INTEGER AS bin, lo + (bins.bin - 1) * wd AS bin_low, lo + bins.bin * wd AS bin_high,
       coalesce(c.n, 0)::BIGINT AS customers, med AS median_value
FROM bins CROSS JOIN w LEFT JOIN c USING (bin)
