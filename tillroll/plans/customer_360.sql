-- One row per customer: cleaned profile, order totals, cohort and RFM segment.
WITH c AS (SELECT DISTINCT * FROM dim_customers),
s AS (SELECT *, regexp_replace(city, '^[\s\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}\x{85}]+|[\s\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS sc,
             regexp_replace(state, '^[\s\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}\x{85}]+|[\s\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS ss
      FROM c),
t AS (SELECT *, list_reduce(
                  list_transform(regexp_extract_all(lower(sc), '[^\p{L}]*\p{L}*'),
                                 lambda x: CASE WHEN regexp_matches(x, '\p{L}') THEN
                                        regexp_extract(x, '^[^\p{L}]*') || upper(substr(regexp_extract(x, '\p{L}.*$'), 1, 1)) || substr(regexp_extract(x, '\p{L}.*$'), 2)
                                      ELSE x END),
                  lambda a, b: a || b) AS tc
      FROM s),
prof AS (SELECT customer_id, region, acquisition_channel, loyalty_member, signup_date,
                CASE WHEN sc IS NULL THEN NULL WHEN coalesce(tc, '') = 'Nan' THEN NULL ELSE coalesce(tc, '') END AS city,
                CASE WHEN upper(ss) = 'NAN' THEN NULL ELSE upper(ss) END AS state,
                coalesce(contains(email, '@') AND contains(split_part(email, '@', -1), '.'), false) AS email_valid
         FROM t),
o AS (SELECT DISTINCT * FROM fact_orders),
lo AS (SELECT order_id, sum(abs(quantity) * unit_price) AS rev FROM (SELECT DISTINCT * FROM fact_order_items) GROUP BY 1),
h AS (SELECT o.customer_id, count(*) AS orders, count(*) FILTER (WHERE order_status = 'Completed') AS done,
             sum(lo.rev) FILTER (WHERE order_status = 'Completed') AS rev,
             min(order_date) FILTER (WHERE order_status = 'Completed') AS first_d,
             max(order_date) FILTER (WHERE order_status = 'Completed') AS last_d
      FROM o LEFT JOIN lo USING (order_id) WHERE o.customer_id IS NOT NULL GROUP BY 1),
g AS (SELECT o.customer_id, max(o.order_date) AS last, count(DISTINCT o.order_id) AS freq, sum(lo.rev) AS mon
      FROM o JOIN lo USING (order_id) WHERE o.order_status = 'Completed' AND o.customer_id IS NOT NULL GROUP BY 1),
sc AS (SELECT *, ntile(4) OVER (ORDER BY last DESC, customer_id) AS r,
                 ntile(4) OVER (ORDER BY freq, customer_id) AS f,
                 ntile(4) OVER (ORDER BY mon, customer_id) AS m FROM g),
seg AS (SELECT customer_id, CASE WHEN r >= 3 AND f >= 3 AND m >= 3 THEN 'Champions'
                                 WHEN r >= 3 AND f <= 2 THEN 'New / Promising'
                                 WHEN r <= 2 AND f >= 3 AND m >= 3 THEN 'At Risk (High Value)'
                                 WHEN r <= 2 AND f <= 2 THEN 'Lost / Dormant'
                                 ELSE 'Needs Attention' END AS customer_segment FROM sc)
SELECT p.customer_id, p.region, p.city, p.state, p.acquisition_channel, p.loyalty_member, p.email_valid, p.signup_date,
       coalesce(h.orders, 0)::BIGINT AS orders, coalesce(h.done, 0)::BIGINT AS completed_orders,
       CAST(coalesce(h.rev, 0) AS DECIMAL(22,2)) AS completed_revenue, h.first_d AS first_order_date,
       h.last_d AS last_order_date, strftime(h.first_d, '%Y-%m') AS cohort_month, seg.customer_segment
FROM prof p LEFT JOIN h USING (customer_id) LEFT JOIN seg USING (customer_id)
