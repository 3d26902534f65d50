-- Votes, distinct titles and first/last vote time per voting account.
SELECT user_id, count(*) AS votes, count(DISTINCT title) AS titles,
       min(dt_current_timestamp) AS first_vote, max(dt_current_timestamp) AS last_vote
FROM (SELECT DISTINCT * FROM movies) WHERE user_id IS NOT NULL GROUP BY user_id
