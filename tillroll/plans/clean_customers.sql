-- Cleaned customers: Python-style title-case city, upper-case state, email flag, filled gender.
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
      FROM s)
SELECT customer_id, first_name, last_name, email, coalesce(gender, 'Not Specified') AS gender, birth_date, signup_date,
       CASE WHEN sc IS NULL THEN NULL WHEN coalesce(tc, '') = 'Nan' THEN NULL ELSE coalesce(tc, '') END AS city,
       CASE WHEN upper(ss) = 'NAN' THEN NULL ELSE upper(ss) END AS state,
       region, acquisition_channel, loyalty_member,
       coalesce(contains(email, '@') AND contains(split_part(email, '@', -1), '.'), false) AS email_valid
FROM t
