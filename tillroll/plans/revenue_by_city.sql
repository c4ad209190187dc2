-- Completed revenue per standardized city beside that of its best-selling spelling.
WITH c AS (SELECT DISTINCT * FROM dim_customers),
t AS (SELECT customer_id, city AS stored, lower(regexp_replace(city, '^[\s\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}\x{85}]+|[\s\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}\x{85}]+$', '', 'g')) AS low FROM c),
n AS (SELECT customer_id, stored,
             coalesce(list_aggregate(list_transform(regexp_extract_all(low, '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || x[2:]), 'string_agg', ''), low) AS city
      FROM t),
l AS (SELECT DISTINCT * FROM fact_order_items),
o AS (SELECT DISTINCT * FROM fact_orders WHERE order_status = 'Completed'),
s AS (SELECT nullif(n.city, 'Nan') AS city, n.stored, count(DISTINCT n.customer_id) AS customers, sum(abs(l.quantity) * l.unit_price) AS rev
      FROM l JOIN o USING (order_id) JOIN n USING (customer_id) GROUP BY ALL)
SELECT city, sum(customers)::BIGINT AS customers, CAST(sum(rev) AS DECIMAL(22,2)) AS revenue, count(*) AS spellings,
       CAST(max(rev) AS DECIMAL(22,2)) AS top_spelling_revenue
FROM s GROUP BY city
