-- Days from order to its first refund change, per payment method.
WITH c AS (SELECT DISTINCT change_id, order_id, changed_at,
                  CASE lower(trim(new_status)) WHEN 'completed' THEN 'Completed' WHEN 'cancelled' THEN 'Cancelled'
                                                WHEN 'refunded' THEN 'Refunded' END AS status
           FROM order_status_changes),
f AS (SELECT order_id, min(changed_at) AS at FROM c WHERE status = 'Refunded' GROUP BY 1),
o AS (SELECT DISTINCT order_id, order_date, payment_method FROM fact_orders),
x AS (SELECT o.payment_method, (CAST(timezone('UTC', f.at) AS DATE) - o.order_date) AS lag FROM o JOIN f USING (order_id))
SELECT payment_method, count(*)::BIGINT AS refunded_orders,
       (sign(sum(lag)) * ((2 * abs(sum(lag)) * 100 + count(*)) // (2 * count(*))) / 100.0)::DOUBLE AS avg_lag_days,
       quantile_cont(lag, 0.5)::DOUBLE AS median_lag_days
FROM x GROUP BY 1
