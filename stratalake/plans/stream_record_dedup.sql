-- Each distinct stored row once.
SELECT DISTINCT source, load_date, page, pos, fetched_at, record FROM brewery_records
