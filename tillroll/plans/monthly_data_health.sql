-- Duplicate order rows, negative-quantity lines and missing shipping per month.
WITH raw AS (SELECT strftime(order_date, '%Y-%m') AS m, count(*) AS n FROM fact_orders GROUP BY 1),
o AS (SELECT DISTINCT * FROM fact_orders),
om AS (SELECT strftime(order_date, '%Y-%m') AS m, count(*) AS orders,
              count(*) FILTER (WHERE shipping_cost IS NULL) AS miss FROM o GROUP BY 1),
neg AS (SELECT strftime(o.order_date, '%Y-%m') AS m, count(DISTINCT l.order_item_id) AS k
        FROM fact_order_items l JOIN o USING (order_id) WHERE l.quantity < 0 GROUP BY 1)
SELECT om.m AS order_month, om.orders::BIGINT AS orders, (raw.n - om.orders)::BIGINT AS duplicate_order_rows,
       coalesce(neg.k, 0)::BIGINT AS negative_quantity_lines, om.miss::BIGINT AS missing_shipping_orders
FROM om JOIN raw USING (m) LEFT JOIN neg USING (m)
