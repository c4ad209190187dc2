-- Current status per order after the change feed: latest valid change wins.
WITH o AS (SELECT DISTINCT order_id, order_status FROM fact_orders),
c AS (SELECT DISTINCT change_id, order_id, changed_at,
             CASE lower(trim(new_status)) WHEN 'completed' THEN 'Completed' WHEN 'cancelled' THEN 'Cancelled'
                                           WHEN 'refunded' THEN 'Refunded' END AS status
      FROM order_status_changes),
v AS (SELECT * FROM c WHERE status IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) AS rn,
             count(*) OVER (PARTITION BY order_id) AS n FROM v)
SELECT o.order_id, o.order_status, coalesce(r.status, o.order_status) AS current_status,
       r.changed_at AS status_changed_at, coalesce(r.n, 0)::BIGINT AS change_count
FROM o LEFT JOIN r ON r.order_id = o.order_id AND r.rn = 1
