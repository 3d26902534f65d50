-- Distinct votes per current-profile country and first genre.
WITH profiles AS (
  SELECT user_id, address.country AS country FROM users
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY dt_current_timestamp DESC, uid DESC) = 1
),
v AS (SELECT DISTINCT * FROM movies),
g AS (SELECT user_id, CASE
    WHEN left(trim(genres), 1) NOT IN ('[', '{') THEN NULL
    ELSE (WITH t AS (SELECT try(json(CASE WHEN contains(trim(genres), '"') THEN trim(genres)
                                           ELSE replace(trim(genres), '''', '"') END)) AS j)
          SELECT CASE WHEN left(trim(genres), 1) = '[' THEN json_extract_string(j, '$[0].name')
                      ELSE json_extract_string(j, '$.name') END FROM t)
  END AS genre FROM v)
SELECT p.country, g.genre, count(*) AS votes
FROM g JOIN profiles p USING (user_id) GROUP BY ALL
