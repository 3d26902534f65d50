-- Distinct rows per delivered table and how many of them silver would drop, blank or price at zero.
WITH u AS (SELECT DISTINCT * FROM users), s AS (SELECT DISTINCT * FROM subscriptions),
c AS (SELECT DISTINCT * FROM credit_cards), v AS (SELECT DISTINCT * FROM movies),
prices AS (SELECT *, CASE plan WHEN 'Basic' THEN 6 WHEN 'Bronze' THEN 8 WHEN 'Business' THEN 10 WHEN 'Diamond' THEN 14
  WHEN 'Essential' THEN 9 WHEN 'Gold' THEN 25 WHEN 'Platinum' THEN 9 WHEN 'Premium' THEN 13
  WHEN 'Professional' THEN 17 WHEN 'Silver' THEN 11 WHEN 'Standard' THEN 13 WHEN 'Starter' THEN 5
  WHEN 'Student' THEN 2 ELSE 0 END AS price FROM s),
g AS (SELECT *, CASE
    WHEN left(trim(genres), 1) NOT IN ('[', '{') THEN NULL
    ELSE (WITH t AS (SELECT try(json(CASE WHEN contains(trim(genres), '"') THEN trim(genres)
                                           ELSE replace(trim(genres), '''', '"') END)) AS j)
          SELECT CASE WHEN left(trim(genres), 1) = '[' THEN json_extract_string(j, '$[0].name')
                      ELSE json_extract_string(j, '$.name') END FROM t)
  END AS genre FROM v)
SELECT 'users' AS entity, 'not_subscriber' AS problem, count(*) AS rows,
       count(*) FILTER (NOT EXISTS (FROM s WHERE s.user_id = u.user_id) OR NOT EXISTS (FROM c WHERE c.user_id = u.user_id)) AS affected FROM u
UNION ALL SELECT 'users', 'not_voter', count(*), count(*) FILTER (NOT EXISTS (FROM v WHERE v.user_id = u.user_id)) FROM u
UNION ALL SELECT 'subscriptions', 'unknown_user', count(*), count(*) FILTER (NOT EXISTS (FROM u WHERE s.user_id = u.user_id)) FROM s
UNION ALL SELECT 'credit_cards', 'unknown_user', count(*), count(*) FILTER (NOT EXISTS (FROM u WHERE c.user_id = u.user_id)) FROM c
UNION ALL SELECT 'movies', 'unknown_user', count(*), count(*) FILTER (NOT EXISTS (FROM u WHERE v.user_id = u.user_id)) FROM v
UNION ALL SELECT 'subscriptions', 'unknown_plan', count(*), count(*) FILTER (plan IS NULL OR (plan <> 'Free Trial' AND price = 0)) FROM prices
UNION ALL SELECT 'movies', 'popularity_lost', count(*), count(*) FILTER (popularity IS NOT NULL AND try_cast(trim(popularity) AS DOUBLE) IS NULL) FROM v
UNION ALL SELECT 'movies', 'genre_lost', count(*), count(*) FILTER (genres IS NOT NULL AND genre IS NULL) FROM g
