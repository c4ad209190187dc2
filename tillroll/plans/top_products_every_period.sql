-- Top five products by completed revenue in each month and over all time.
WITH o AS (SELECT DISTINCT * FROM fact_orders WHERE order_status = 'Completed' AND order_date <= DATE '2025-12-31'),
l AS (SELECT DISTINCT * FROM fact_order_items),
p AS (SELECT DISTINCT product_id, product_name FROM dim_products),
s AS (SELECT strftime(o.order_date, '%Y-%m') AS month, p.product_id, p.product_name, abs(l.quantity) * l.unit_price AS amount
      FROM l JOIN o USING (order_id) JOIN p USING (product_id)),
g AS (SELECT coalesce(month, 'All time') AS period, product_id, product_name, sum(amount) AS rev
      FROM s GROUP BY GROUPING SETS ((month, product_id, product_name), (product_id, product_name)))
SELECT period, row_number() OVER (PARTITION BY period ORDER BY rev DESC, product_id)::INTEGER AS product_rank,
       product_id, product_name, CAST(rev AS DECIMAL(22,2)) AS revenue
FROM g QUALIFY product_rank <= 5
