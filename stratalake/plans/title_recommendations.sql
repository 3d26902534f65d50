-- Ten titles for each title, by the share of common voters.
WITH votes AS (
  SELECT DISTINCT user_id, trim(title, ' ') AS title FROM movies WHERE user_id IS NOT NULL AND trim(title, ' ') <> ''
),
sizes AS (SELECT title, count(*) AS n FROM votes GROUP BY title),
pairs AS (
  SELECT a.title, b.title AS recommended_title, count(*) AS shared
  FROM votes a JOIN votes b ON a.user_id = b.user_id AND a.title <> b.title GROUP BY ALL
),
rated AS (
  SELECT p.title, recommended_title, shared, shared / (x.n + y.n - shared) AS similarity
  FROM pairs p JOIN sizes x ON x.title = p.title JOIN sizes y ON y.title = recommended_title
)
SELECT title, CAST(row_number() OVER (PARTITION BY title ORDER BY similarity DESC, recommended_title) AS INTEGER) AS position,
       recommended_title, shared AS shared_voters, similarity
FROM rated QUALIFY position <= 10
