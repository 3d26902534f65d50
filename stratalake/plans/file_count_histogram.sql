-- Readable landed files per record count, per source and load date.
WITH totals AS (
  SELECT source, load_date,
         try_cast(trim(json_extract_string(arg_max(body, requested_at), '$.total')) AS BIGINT) AS total
  FROM api_meta WHERE status = 200 GROUP BY source, load_date
),
placed AS (
  SELECT source, load_date, record,
         row_number() OVER (PARTITION BY source, load_date ORDER BY page, pos, fetched_at) - 1 AS i
  FROM brewery_records WHERE (source, load_date) IN (SELECT (source, load_date) FROM totals WHERE total IS NOT NULL)
),
rec AS (
  SELECT source, load_date,
         'PART_' || CAST(i // 1000 + 1 AS VARCHAR) || '_AT_' || strftime(load_date, '%Y_%m_%d') || '.json' AS file_name,
         CAST(i % 1000 AS INTEGER) AS record_index, record, try(json(record)) AS j
  FROM placed
),
files AS (
  SELECT source, load_date, file_name, bool_and(j IS NOT NULL) AS readable, count(*) AS n_records
  FROM rec GROUP BY ALL
)
SELECT source, load_date, n_records, count(*) AS files FROM files WHERE readable GROUP BY ALL
