-- Cleaned orders: absolute discount, store type and median-imputed shipping.
WITH o AS (SELECT DISTINCT * FROM fact_orders),
ot AS (SELECT o.*, s.store_type FROM o LEFT JOIN dim_stores s USING (store_id)),
med AS (SELECT store_type, median(shipping_cost::DOUBLE) AS m FROM ot
        WHERE store_type IS NOT NULL AND shipping_cost IS NOT NULL GROUP BY 1)
SELECT order_id, customer_id, store_id, order_date, order_status, payment_method,
       coalesce(shipping_cost::DECIMAL(9,3), round(med.m, 3)::DECIMAL(9,3)) AS shipping_cost,
       abs(discount_amount) AS discount_amount, ot.store_type
FROM ot LEFT JOIN med USING (store_type)
