-- Product pairs found together in at least five completed orders.
WITH b AS (SELECT DISTINCT l.order_id, l.product_id FROM fact_order_items l
           WHERE l.order_id IN (SELECT order_id FROM fact_orders WHERE order_status = 'Completed')
             AND l.product_id IN (SELECT product_id FROM dim_products)),
n AS (SELECT count(DISTINCT order_id) AS n FROM b),
h AS (SELECT product_id, count(*) AS k FROM b GROUP BY 1),
p AS (SELECT x.product_id AS a, y.product_id AS b, count(*) AS k FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
      GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT p.a AS product_a, p.b AS product_b, p.k::BIGINT AS orders_together, p.k / n.n AS support, p.k / ha.k AS confidence_a_to_b,
       p.k / hb.k AS confidence_b_to_a, p.k::DOUBLE * n.n / (ha.k::DOUBLE * hb.k) AS lift
FROM p, n, h ha, h hb WHERE ha.product_id = p.a AND hb.product_id = p.b
