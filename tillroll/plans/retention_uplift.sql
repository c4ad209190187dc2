-- What-if revenue and profit from five percent more repeat buyers.
WITH o AS (SELECT DISTINCT * FROM fact_orders
           WHERE order_status = 'Completed' AND customer_id IS NOT NULL AND order_date <= DATE '2025-12-31'),
l AS (SELECT order_id, sum(abs(quantity) * unit_price) AS rev, sum(abs(quantity) * unit_cost) AS cost
      FROM (SELECT DISTINCT * FROM fact_order_items) GROUP BY 1),
a AS (SELECT count(DISTINCT o.customer_id)::DOUBLE / count(DISTINCT strftime(o.order_date, '%Y-%m')) AS n,
             sum(l.rev)::DOUBLE / count(*) AS aov,
             (sum(l.rev) - sum(l.cost))::DOUBLE / sum(l.rev)::DOUBLE AS margin
      FROM o LEFT JOIN l USING (order_id))
SELECT round(n, 2) AS new_customers_per_month, round(aov, 2) AS avg_order_value, round(margin, 2) AS margin,
       round(n * 0.05, 2) AS extra_repeat_customers, round(n * 0.05 * aov, 2) AS extra_monthly_revenue,
       round(n * 0.05 * aov * margin, 2) AS extra_monthly_profit, round(n * 0.05 * aov * 12, 2) AS extra_annual_revenue,
       round(n * 0.05 * aov * margin * 12, 2) AS extra_annual_profit
FROM a
