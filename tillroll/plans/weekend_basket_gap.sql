-- Order value and lines per order, Friday to Sunday against Monday to Thursday, per store type.
WITH o AS (SELECT DISTINCT order_id, store_id, order_date FROM fact_orders WHERE order_status = 'Completed'),
l AS (SELECT order_id, sum(abs(quantity) * unit_price) AS value, count(*) AS lines
      FROM (SELECT DISTINCT order_item_id, order_id, abs(quantity) AS quantity, unit_price FROM fact_order_items) GROUP BY 1),
s AS (SELECT DISTINCT store_id, store_type FROM dim_stores),
j AS (SELECT store_type, dayofweek(order_date) IN (0, 5, 6) AS weekend, value, lines FROM o JOIN l USING (order_id) LEFT JOIN s USING (store_id)),
g AS (SELECT store_type, count(*) FILTER (WHERE weekend) AS wo, count(*) FILTER (WHERE NOT weekend) AS dn,
             sum(value) FILTER (WHERE weekend)::DOUBLE / nullif(wo, 0) AS wv, sum(value) FILTER (WHERE NOT weekend)::DOUBLE / nullif(dn, 0) AS dv,
             sum(lines) FILTER (WHERE weekend)::DOUBLE / nullif(wo, 0) AS wl, sum(lines) FILTER (WHERE NOT weekend)::DOUBLE / nullif(dn, 0) AS dl
      FROM j GROUP BY 1)
SELECT store_type, wo AS weekend_orders, dn AS weekday_orders, round(wv, 2) AS weekend_avg_order_value, round(dv, 2) AS weekday_avg_order_value,
       round(100 * (wv / nullif(dv, 0) - 1), 1) AS order_value_gap_pct, round(wl, 2) AS weekend_lines_per_order,
       round(dl, 2) AS weekday_lines_per_order, round(100 * (wl / nullif(dl, 0) - 1), 1) AS lines_gap_pct
FROM g
