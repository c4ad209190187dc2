-- Completed revenue and profit after each cleaning step, on top of the steps before.
WITH o AS (SELECT * FROM fact_orders WHERE order_status = 'Completed'),
o1 AS (SELECT DISTINCT * FROM o),
l AS (SELECT * FROM fact_order_items),
l1 AS (SELECT DISTINCT * FROM l),
r AS (
    SELECT 1 AS step_number, 'uncleaned' AS step, line_total AS t, line_cost AS c FROM l JOIN o USING (order_id)
    UNION ALL SELECT 2, 'repeated_orders', line_total, line_cost FROM l JOIN o1 USING (order_id)
    UNION ALL SELECT 3, 'repeated_lines', line_total, line_cost FROM l1 JOIN o1 USING (order_id)
    UNION ALL SELECT 4, 'sign_errors', if(quantity < 0, -quantity * unit_price, line_total), if(quantity < 0, -quantity * unit_cost, line_cost)
              FROM l1 JOIN o1 USING (order_id)
    UNION ALL SELECT 5, 'recomputed_amounts', abs(quantity) * unit_price, abs(quantity) * unit_cost FROM l1 JOIN o1 USING (order_id)
),
s AS (SELECT step_number, step, count(*) AS lines, CAST(sum(t) AS DECIMAL(22,2)) AS revenue, CAST(sum(t - c) AS DECIMAL(23,2)) AS profit FROM r GROUP BY ALL)
SELECT step_number, step, lines, revenue, profit,
       revenue - lag(revenue, 1, revenue) OVER (ORDER BY step_number) AS revenue_change,
       profit - lag(profit, 1, profit) OVER (ORDER BY step_number) AS profit_change
FROM s
