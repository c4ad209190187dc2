-- Cleaned lines: absolute quantity, recomputed total and cost.
SELECT order_item_id, order_id, product_id, abs(quantity) AS quantity, unit_price, unit_cost,
       CAST(abs(quantity) * unit_price AS DECIMAL(12,2)) AS line_total,
       CAST(abs(quantity) * unit_cost AS DECIMAL(12,2)) AS line_cost
FROM (SELECT DISTINCT * FROM fact_order_items)
