-- Completed customer value by loyalty membership.
WITH o AS (SELECT DISTINCT * FROM fact_orders WHERE order_status = 'Completed' AND customer_id IS NOT NULL),
l AS (SELECT DISTINCT * FROM fact_order_items),
c AS (SELECT DISTINCT customer_id, loyalty_member FROM dim_customers),
v AS (SELECT o.customer_id, sum(abs(l.quantity) * l.unit_price) AS val, count(DISTINCT o.order_id) AS n
      FROM l JOIN o USING (order_id) GROUP BY 1),
g AS (SELECT c.loyalty_member, count(*) AS customers, CAST(sum(val) * 100 AS HUGEINT) AS cents, sum(n) AS orders
      FROM v JOIN c USING (customer_id) GROUP BY 1),
t AS (SELECT sum(cents) AS total FROM g)
SELECT loyalty_member, customers::BIGINT AS customers,
       (((2 * cents * 100 + customers * 100) // (2 * customers * 100)) / 100.0)::DOUBLE AS avg_customer_value,
       (((2 * orders * 100 + customers) // (2 * customers)) / 100.0)::DOUBLE AS avg_orders_per_customer,
       (((2 * cents * 1000 + total) // (2 * total)) / 10.0)::DOUBLE AS pct_of_revenue
FROM g, t
