-- Distinct movie votes per release text before the first '-'.
SELECT split_part(release_date, '-', 1) AS release, count(*) AS votes
FROM (SELECT DISTINCT * FROM movies) GROUP BY 1
