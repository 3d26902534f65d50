-- Planned and stored pages per load with distinct fetches and stored rows.
WITH totals AS (
  SELECT source, load_date,
         try_cast(trim(json_extract_string(arg_max(body, requested_at), '$.total')) AS BIGINT) AS total
  FROM api_meta WHERE status = 200 GROUP BY source, load_date
),
planned AS (
  SELECT source, load_date, CAST(unnest(range(1, CAST(ceil(total / 100.0) AS BIGINT) + 1)) AS INTEGER) AS page
  FROM totals WHERE total > 0
),
stored AS (
  SELECT source, load_date, page, count(DISTINCT fetched_at) AS fetches, count(*) AS rows
  FROM brewery_records GROUP BY ALL
)
SELECT source, load_date, page, pl.page IS NOT NULL AS expected,
       coalesce(s.fetches, 0) AS fetches, coalesce(s.rows, 0) AS rows
FROM planned pl FULL OUTER JOIN stored s USING (source, load_date, page)
