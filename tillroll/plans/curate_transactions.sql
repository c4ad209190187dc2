-- Cleaned, enriched transactions: one row per distinct line, orphans kept.
WITH l AS (SELECT DISTINCT * FROM fact_order_items),
o AS (SELECT DISTINCT * FROM fact_orders),
ot AS (SELECT o.*, s.store_type FROM o LEFT JOIN dim_stores s USING (store_id)),
med AS (SELECT store_type, median(shipping_cost::DOUBLE) AS m FROM ot
        WHERE store_type IS NOT NULL AND shipping_cost IS NOT NULL GROUP BY 1),
co AS (SELECT ot.order_id, ot.customer_id, ot.store_id, ot.order_date, ot.order_status, ot.payment_method,
              coalesce(ot.shipping_cost::DECIMAL(9,3), round(med.m, 3)::DECIMAL(9,3)) AS shipping_cost,
              abs(ot.discount_amount) AS discount_amount, ot.store_type
       FROM ot LEFT JOIN med USING (store_type)),
c AS (SELECT DISTINCT customer_id, region, acquisition_channel, loyalty_member, signup_date FROM dim_customers),
p AS (SELECT DISTINCT product_id, category, brand FROM dim_products),
x AS (SELECT l.order_item_id, l.order_id, l.product_id, abs(l.quantity) AS quantity, l.unit_price, l.unit_cost,
             CAST(abs(l.quantity) * l.unit_price AS DECIMAL(12,2)) AS line_total,
             CAST(abs(l.quantity) * l.unit_cost AS DECIMAL(12,2)) AS line_cost,
             co.customer_id, co.store_id, co.order_date, co.order_status, co.payment_method, co.shipping_cost,
             co.discount_amount, co.store_type, c.region, c.acquisition_channel, c.loyalty_member, c.signup_date,
             p.category, p.brand
      FROM l LEFT JOIN co USING (order_id) LEFT JOIN c ON c.customer_id = co.customer_id LEFT JOIN p ON p.product_id = l.product_id)
SELECT order_item_id, order_id, product_id, quantity, unit_price, unit_cost, line_total, line_cost,
       CAST(line_total - line_cost AS DECIMAL(13,2)) AS line_profit,
       CASE WHEN line_total = 0 THEN NULL ELSE
         (sign(line_total - line_cost) * ((2 * abs(CAST((line_total - line_cost) * 100 AS HUGEINT)) * 10000 + CAST(line_total * 100 AS HUGEINT)) // (2 * CAST(line_total * 100 AS HUGEINT))) / 10000.0) END::DOUBLE AS margin_pct,
       customer_id, store_id, order_date, order_status, payment_method, shipping_cost, discount_amount, store_type,
       region, acquisition_channel, loyalty_member, signup_date, category, brand,
       year(order_date)::INTEGER AS order_year, strftime(order_date, '%Y-%m') AS order_month,
       strftime(order_date, '%A') AS order_weekday,
       CASE WHEN order_date IS NULL OR signup_date IS NULL THEN NULL ELSE greatest(order_date - signup_date, 0) END::INTEGER AS customer_tenure_days
FROM x
