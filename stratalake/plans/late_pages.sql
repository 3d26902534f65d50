-- Pages fetched on a later UTC day than their load date, with hours past that day.
SELECT DISTINCT source, load_date, page, fetched_at,
       (epoch_us(fetched_at) - epoch_us((load_date + 1)::TIMESTAMP)) / 3600000000.0 AS hours_late
FROM brewery_records
WHERE CAST(timezone('UTC', fetched_at) AS DATE) > load_date
