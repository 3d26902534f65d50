-- Distinct vote ids per hour window (UTC) and first genre.
WITH v AS (SELECT * FROM movies QUALIFY row_number() OVER (PARTITION BY id ORDER BY dt_current_timestamp) = 1),
g AS (SELECT date_trunc('hour', CAST(dt_current_timestamp AS TIMESTAMP)) AS window_start, CASE
    WHEN left(trim(genres), 1) NOT IN ('[', '{') THEN NULL
    ELSE (WITH t AS (SELECT try(json(CASE WHEN contains(trim(genres), '"') THEN trim(genres)
                                           ELSE replace(trim(genres), '''', '"') END)) AS j)
          SELECT CASE WHEN left(trim(genres), 1) = '[' THEN json_extract_string(j, '$[0].name')
                      ELSE json_extract_string(j, '$.name') END FROM t)
  END AS genre FROM v)
SELECT window_start, genre, count(*) AS votes FROM g GROUP BY ALL
