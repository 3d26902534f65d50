-- Rows, distinct pages and last fetch time per (source, load_date).
SELECT source, load_date, count(*) AS rows, count(DISTINCT page) AS pages, max(fetched_at) AS last_fetched_at
FROM brewery_records GROUP BY ALL
