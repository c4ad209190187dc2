-- Daily counts of status changes per status, redelivered and too-late events dropped.
WITH c AS (SELECT DISTINCT change_id, order_id, changed_at, received_at,
                  CASE lower(trim(new_status)) WHEN 'completed' THEN 'Completed' WHEN 'cancelled' THEN 'Cancelled'
                                                WHEN 'refunded' THEN 'Refunded' END AS status
           FROM order_status_changes),
v AS (SELECT * FROM c WHERE status IS NOT NULL AND received_at <= changed_at + INTERVAL 3 DAY)
SELECT CAST(timezone('UTC', changed_at) AS DATE) AS change_date, status AS new_status,
       count(*)::BIGINT AS events, count(DISTINCT order_id)::BIGINT AS orders
FROM v GROUP BY 1, 2
