-- Monthly completed revenue as booked and after the latest status changes.
WITH o AS (SELECT DISTINCT order_id, order_date, order_status FROM fact_orders),
c AS (SELECT DISTINCT change_id, order_id, changed_at,
             CASE lower(trim(new_status)) WHEN 'completed' THEN 'Completed' WHEN 'cancelled' THEN 'Cancelled'
                                           WHEN 'refunded' THEN 'Refunded' END AS status
      FROM order_status_changes),
r AS (SELECT order_id, status, row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) AS rn
      FROM c WHERE status IS NOT NULL),
cur AS (SELECT o.*, coalesce(r.status, o.order_status) AS now FROM o LEFT JOIN r ON r.order_id = o.order_id AND r.rn = 1),
l AS (SELECT order_id, sum(abs(quantity) * unit_price) AS rev FROM (SELECT DISTINCT * FROM fact_order_items) GROUP BY 1),
x AS (SELECT strftime(order_date, '%Y-%m') AS m, order_status, now, rev FROM cur JOIN l USING (order_id)
      WHERE order_status = 'Completed' OR now = 'Completed')
SELECT m AS order_month,
       CAST(coalesce(sum(rev) FILTER (WHERE order_status = 'Completed'), 0) AS DECIMAL(22,2)) AS booked_revenue,
       CAST(coalesce(sum(rev) FILTER (WHERE now = 'Completed'), 0) AS DECIMAL(22,2)) AS current_revenue,
       CAST(coalesce(sum(rev) FILTER (WHERE order_status = 'Completed'), 0) - coalesce(sum(rev) FILTER (WHERE now = 'Completed'), 0) AS DECIMAL(23,2)) AS lost_revenue
FROM x GROUP BY 1
