-- Cleaned lines above the IQR upper bound, labelled bulk or suspect.
WITH l AS (SELECT order_item_id, order_id, product_id, abs(quantity) AS quantity,
                  CAST(abs(quantity) * unit_price AS DECIMAL(12,2)) AS line_total
           FROM (SELECT DISTINCT * FROM fact_order_items)),
q AS (SELECT quantile_cont(line_total::DOUBLE, 0.25) AS q1, quantile_cont(line_total::DOUBLE, 0.75) AS q3 FROM l)
SELECT order_item_id, order_id, product_id, quantity, line_total,
       CASE WHEN quantity >= 20 THEN 'Legitimate Bulk Order' ELSE 'Investigate: Possible Data Error' END AS outlier_type
FROM l, q WHERE line_total::DOUBLE > q3 + 1.5 * (q3 - q1)
