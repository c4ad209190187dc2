-- NULLs per column of each star table after removing repeated rows.
WITH t AS (
    SELECT 'dim_customers' AS table_name, column_name, null_rows, rows FROM (
        SELECT count(*) AS rows, count(*) FILTER (WHERE customer_id IS NULL) AS customer_id, count(*) FILTER (WHERE first_name IS NULL) AS first_name,
               count(*) FILTER (WHERE last_name IS NULL) AS last_name, count(*) FILTER (WHERE email IS NULL) AS email,
               count(*) FILTER (WHERE gender IS NULL) AS gender, count(*) FILTER (WHERE birth_date IS NULL) AS birth_date,
               count(*) FILTER (WHERE signup_date IS NULL) AS signup_date, count(*) FILTER (WHERE city IS NULL) AS city,
               count(*) FILTER (WHERE state IS NULL) AS state, count(*) FILTER (WHERE region IS NULL) AS region,
               count(*) FILTER (WHERE acquisition_channel IS NULL) AS acquisition_channel, count(*) FILTER (WHERE loyalty_member IS NULL) AS loyalty_member
        FROM (SELECT DISTINCT * FROM dim_customers)
    ) UNPIVOT (null_rows FOR column_name IN (customer_id, first_name, last_name, email, gender, birth_date, signup_date, city, state, region, acquisition_channel, loyalty_member))
    UNION ALL
    SELECT 'dim_products', column_name, null_rows, rows FROM (
        SELECT count(*) AS rows, count(*) FILTER (WHERE product_id IS NULL) AS product_id, count(*) FILTER (WHERE product_name IS NULL) AS product_name,
               count(*) FILTER (WHERE category IS NULL) AS category, count(*) FILTER (WHERE subcategory IS NULL) AS subcategory,
               count(*) FILTER (WHERE brand IS NULL) AS brand, count(*) FILTER (WHERE unit_cost IS NULL) AS unit_cost,
               count(*) FILTER (WHERE unit_price IS NULL) AS unit_price, count(*) FILTER (WHERE launch_date IS NULL) AS launch_date
        FROM (SELECT DISTINCT * FROM dim_products)
    ) UNPIVOT (null_rows FOR column_name IN (product_id, product_name, category, subcategory, brand, unit_cost, unit_price, launch_date))
    UNION ALL
    SELECT 'dim_stores', column_name, null_rows, rows FROM (
        SELECT count(*) AS rows, count(*) FILTER (WHERE store_id IS NULL) AS store_id, count(*) FILTER (WHERE store_name IS NULL) AS store_name,
               count(*) FILTER (WHERE store_type IS NULL) AS store_type, count(*) FILTER (WHERE city IS NULL) AS city,
               count(*) FILTER (WHERE state IS NULL) AS state, count(*) FILTER (WHERE region IS NULL) AS region,
               count(*) FILTER (WHERE open_date IS NULL) AS open_date, count(*) FILTER (WHERE square_footage IS NULL) AS square_footage
        FROM (SELECT DISTINCT * FROM dim_stores)
    ) UNPIVOT (null_rows FOR column_name IN (store_id, store_name, store_type, city, state, region, open_date, square_footage))
    UNION ALL
    SELECT 'fact_orders', column_name, null_rows, rows FROM (
        SELECT count(*) AS rows, count(*) FILTER (WHERE order_id IS NULL) AS order_id, count(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
               count(*) FILTER (WHERE store_id IS NULL) AS store_id, count(*) FILTER (WHERE order_date IS NULL) AS order_date,
               count(*) FILTER (WHERE order_status IS NULL) AS order_status, count(*) FILTER (WHERE payment_method IS NULL) AS payment_method,
               count(*) FILTER (WHERE shipping_cost IS NULL) AS shipping_cost, count(*) FILTER (WHERE discount_amount IS NULL) AS discount_amount
        FROM (SELECT DISTINCT * FROM fact_orders)
    ) UNPIVOT (null_rows FOR column_name IN (order_id, customer_id, store_id, order_date, order_status, payment_method, shipping_cost, discount_amount))
    UNION ALL
    SELECT 'fact_order_items', column_name, null_rows, rows FROM (
        SELECT count(*) AS rows, count(*) FILTER (WHERE order_item_id IS NULL) AS order_item_id, count(*) FILTER (WHERE order_id IS NULL) AS order_id,
               count(*) FILTER (WHERE product_id IS NULL) AS product_id, count(*) FILTER (WHERE quantity IS NULL) AS quantity,
               count(*) FILTER (WHERE unit_price IS NULL) AS unit_price, count(*) FILTER (WHERE unit_cost IS NULL) AS unit_cost,
               count(*) FILTER (WHERE line_total IS NULL) AS line_total, count(*) FILTER (WHERE line_cost IS NULL) AS line_cost
        FROM (SELECT DISTINCT * FROM fact_order_items)
    ) UNPIVOT (null_rows FOR column_name IN (order_item_id, order_id, product_id, quantity, unit_price, unit_cost, line_total, line_cost))
)
SELECT table_name, column_name, null_rows::BIGINT AS null_rows,
       (((2 * null_rows * 10000 + rows) // (2 * rows)) / 100.0)::DOUBLE AS null_pct
FROM t WHERE null_rows > 0
