-- Rows of every delivered input table.
SELECT 'brewery_records' AS table_name, count(*) AS rows FROM brewery_records
UNION ALL SELECT 'api_meta', count(*) FROM api_meta
UNION ALL SELECT 'users', count(*) FROM users
UNION ALL SELECT 'subscriptions', count(*) FROM subscriptions
UNION ALL SELECT 'credit_cards', count(*) FROM credit_cards
UNION ALL SELECT 'movies', count(*) FROM movies
