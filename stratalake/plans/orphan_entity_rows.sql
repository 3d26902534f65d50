-- Subscription, card and vote rows whose user is NULL or unknown.
WITH known AS (SELECT DISTINCT user_id FROM users)
SELECT DISTINCT 'subscriptions' AS entity, id, user_id FROM subscriptions
WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM known)
UNION
SELECT DISTINCT 'credit_cards', id, user_id FROM credit_cards
WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM known)
UNION
SELECT DISTINCT 'movies', id, user_id FROM movies
WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM known)
