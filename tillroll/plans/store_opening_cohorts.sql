-- First twelve months of completed revenue and orders for stores opened within the order history.
WITH o AS (SELECT DISTINCT * FROM fact_orders WHERE order_date <= DATE '2025-12-31'),
span AS (SELECT min(year(order_date) * 12 + month(order_date) - 1) AS f, max(year(order_date) * 12 + month(order_date) - 1) AS t FROM o),
l AS (SELECT order_id, sum(abs(quantity) * unit_price) AS rev FROM (SELECT DISTINCT * FROM fact_order_items) GROUP BY 1),
per AS (SELECT o.store_id, year(o.order_date) * 12 + month(o.order_date) - 1 AS mi, coalesce(sum(l.rev), 0) AS rev, count(*) AS n
        FROM o LEFT JOIN l USING (order_id) WHERE o.order_status = 'Completed' GROUP BY 1, 2),
s AS (SELECT store_id, store_type, year(open_date) * 12 + month(open_date) - 1 AS om FROM dim_stores, span
      WHERE year(open_date) * 12 + month(open_date) - 1 BETWEEN f AND t),
cells AS (SELECT s.*, k, om + k AS mi FROM s, span, (SELECT unnest(range(0, 12)) AS k) WHERE om + k <= span.t)
SELECT cells.store_id, cells.store_type, k::INTEGER AS months_since_open, printf('%04d-%02d', cells.mi // 12, cells.mi % 12 + 1) AS order_month,
       CAST(coalesce(per.rev, 0) AS DECIMAL(22,2)) AS revenue, coalesce(per.n, 0)::BIGINT AS orders
FROM cells LEFT JOIN per ON per.store_id = cells.store_id AND per.mi = cells.mi
