-- Distinct votes per first listed genre: count, mean vote average, total vote count.
WITH v AS (SELECT DISTINCT * FROM movies),
g AS (SELECT *, CASE
    WHEN left(trim(genres), 1) NOT IN ('[', '{') THEN NULL
    ELSE (WITH t AS (SELECT try(json(CASE WHEN contains(trim(genres), '"') THEN trim(genres)
                                           ELSE replace(trim(genres), '''', '"') END)) AS j)
          SELECT CASE WHEN left(trim(genres), 1) = '[' THEN json_extract_string(j, '$[0].name')
                      ELSE json_extract_string(j, '$.name') END FROM t)
  END AS genre FROM v)
SELECT genre, count(*) AS votes, avg(vote_average) AS avg_vote, sum(vote_count) AS vote_count_sum
FROM g GROUP BY genre
