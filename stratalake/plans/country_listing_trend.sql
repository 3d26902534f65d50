-- Distinct listings per country and load date, with the change since the country's previous load date.
WITH counts AS (
WITH p AS (SELECT load_date, try(json(record)) AS j FROM brewery_records),
o AS (SELECT load_date, j FROM p WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_type(j, '$.id') = 'VARCHAR')
SELECT load_date,
       nullif(lower(trim(regexp_replace(json_extract_string(j, '$.country'), '[^A-Za-z0-9 ]', '', 'g'))), '') AS country,
       count(DISTINCT json_extract_string(j, '$.id')) AS breweries
FROM o GROUP BY ALL
)
SELECT load_date, country, breweries,
       breweries - lag(breweries) OVER (PARTITION BY country ORDER BY load_date) AS change
FROM counts
