-- What cleaning changes, one metric per row.
WITH c AS (SELECT DISTINCT * FROM dim_customers),
o AS (SELECT DISTINCT * FROM fact_orders),
os AS (SELECT o.*, s.store_id AS known FROM o LEFT JOIN dim_stores s USING (store_id)),
a AS (
    SELECT (SELECT count(*) FROM fact_orders) - (SELECT count(*) FROM o) AS orders_removed,
           (SELECT count(*) FROM dim_customers) - (SELECT count(*) FROM c) AS customers_removed,
           (SELECT count(*) FROM c WHERE NOT coalesce(contains(email, '@') AND contains(split_part(email, '@', -1), '.'), false)) AS bad,
           (SELECT count(*) FROM c) AS nc,
           (SELECT count(*) FROM c WHERE gender IS NULL) AS genders_filled,
           (SELECT count(*) FROM o WHERE discount_amount < 0) AS discounts_fixed,
           (SELECT count(*) FROM os WHERE shipping_cost IS NULL AND known IS NOT NULL) AS shipping_imputed,
           (SELECT count(*) FROM os WHERE shipping_cost IS NULL AND known IS NULL) AS shipping_left_null,
           (SELECT count(DISTINCT order_item_id) FROM fact_order_items WHERE quantity < 0) AS quantities_fixed
)
SELECT metric, value FROM (
    SELECT 'orders_removed' AS metric, orders_removed::DOUBLE AS value FROM a
    UNION ALL SELECT 'customers_removed', customers_removed::DOUBLE FROM a
    UNION ALL SELECT 'emails_invalid', bad::DOUBLE FROM a
    UNION ALL SELECT 'emails_invalid_pct', (((2 * bad * 1000 + nc) // (2 * nc)) / 10.0)::DOUBLE FROM a
    UNION ALL SELECT 'genders_filled', genders_filled::DOUBLE FROM a
    UNION ALL SELECT 'discounts_fixed', discounts_fixed::DOUBLE FROM a
    UNION ALL SELECT 'shipping_imputed', shipping_imputed::DOUBLE FROM a
    UNION ALL SELECT 'shipping_left_null', shipping_left_null::DOUBLE FROM a
    UNION ALL SELECT 'quantities_fixed', quantities_fixed::DOUBLE FROM a
)
