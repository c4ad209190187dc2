-- Status changes per feed source, and how many arrived more than three days late.
WITH c AS (SELECT DISTINCT * FROM order_status_changes),
g AS (SELECT source, count(*) AS n, count(*) FILTER (WHERE received_at > changed_at + INTERVAL 3 DAY) AS late FROM c GROUP BY 1),
t AS (SELECT sum(n) AS total FROM g)
SELECT source, n::BIGINT AS changes, (((2 * n * 1000 + total) // (2 * total)) / 10.0)::DOUBLE AS pct_of_changes,
       late::BIGINT AS late_changes, (((2 * late * 1000 + n) // (2 * n)) / 10.0)::DOUBLE AS late_pct
FROM g, t
