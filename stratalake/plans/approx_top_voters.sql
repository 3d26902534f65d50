-- Accounts with at least 1% of all votes (exact counts).
WITH v AS (SELECT user_id FROM movies WHERE user_id IS NOT NULL),
c AS (SELECT user_id, count(*) AS n FROM v GROUP BY user_id)
SELECT user_id, CAST(n AS DOUBLE) AS votes_estimate FROM c WHERE n >= 0.01 * (SELECT count(*) FROM v)
