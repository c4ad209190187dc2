-- Surplus flat-export rows repeating an (order, product name) pair.
WITH p AS (SELECT order_id, product_name, count(*) AS n FROM flat_transactions GROUP BY 1, 2)
SELECT (SELECT count(*) FROM flat_transactions)::BIGINT AS rows,
       ((SELECT count(*) FROM flat_transactions) - (SELECT count(*) FROM p))::BIGINT AS surplus_rows,
       (SELECT count(*) FROM p WHERE n > 1)::BIGINT AS pairs_repeated,
       ((SELECT count(*) FROM flat_transactions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM flat_transactions)))::BIGINT AS exact_copies
