-- Date range of the flat export and rows without a readable ISO date.
WITH f AS (SELECT CASE WHEN regexp_matches(order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                       THEN try_strptime(order_date, '%Y-%m-%d')::DATE END AS d FROM flat_transactions)
SELECT min(d) AS min_date, max(d) AS max_date, count(*) FILTER (WHERE d IS NULL)::BIGINT AS missing_dates,
       count(d)::BIGINT AS dated_rows
FROM f
