-- Loads with rows fetched after a newer load of the same source had begun.
WITH begun AS (SELECT source, load_date, min(fetched_at) AS first_fetch FROM brewery_records GROUP BY ALL),
overtaken AS (SELECT a.source, a.load_date, min(b.first_fetch) AS overtaken_at
              FROM begun a JOIN begun b ON a.source = b.source AND b.load_date > a.load_date GROUP BY ALL)
SELECT source, load_date, overtaken_at, count(*) AS rows, count(*) FILTER (fetched_at > overtaken_at) AS late_rows,
       count(DISTINCT page) FILTER (fetched_at > overtaken_at) AS late_pages,
       (epoch_us(max(fetched_at)) - epoch_us(overtaken_at)) / 3.6e9 AS delay_hours
FROM brewery_records JOIN overtaken USING (source, load_date)
GROUP BY source, load_date, overtaken_at HAVING late_rows > 0
