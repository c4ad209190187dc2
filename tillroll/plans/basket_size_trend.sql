-- Mean lines, units and value per completed order with lines, per month.
WITH o AS (SELECT DISTINCT order_id, order_date, order_status FROM fact_orders WHERE order_status = 'Completed'),
l AS (SELECT order_id, count(*) AS n, sum(abs(quantity)) AS u, sum(abs(quantity) * unit_price) AS rev
      FROM (SELECT DISTINCT * FROM fact_order_items) GROUP BY 1),
g AS (SELECT strftime(o.order_date, '%Y-%m') AS m, count(*) AS orders, sum(n) AS lines, sum(u) AS units,
             CAST(sum(rev) * 100 AS HUGEINT) AS cents
      FROM o JOIN l USING (order_id) GROUP BY 1)
SELECT m AS order_month, orders::BIGINT AS orders,
       (((2 * lines * 100 + orders) // (2 * orders)) / 100.0)::DOUBLE AS avg_lines_per_order,
       (((2 * units * 100 + orders) // (2 * orders)) / 100.0)::DOUBLE AS avg_units_per_order,
       (((2 * cents * 100 + orders * 100) // (2 * orders * 100)) / 100.0)::DOUBLE AS avg_order_value
FROM g
