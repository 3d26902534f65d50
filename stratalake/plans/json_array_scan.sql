-- Object elements of every readable landed file (loads with a total), contract fields as text.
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
SELECT json_extract_string(j, '$.id') AS id,
       json_extract_string(j, '$.name') AS name,
       json_extract_string(j, '$.brewery_type') AS brewery_type,
       json_extract_string(j, '$.address_1') AS address_1,
       json_extract_string(j, '$.address_2') AS address_2,
       json_extract_string(j, '$.address_3') AS address_3,
       json_extract_string(j, '$.city') AS city,
       json_extract_string(j, '$.state_province') AS state_province,
       json_extract_string(j, '$.postal_code') AS postal_code,
       json_extract_string(j, '$.country') AS country,
       json_extract_string(j, '$.longitude') AS longitude,
       json_extract_string(j, '$.latitude') AS latitude,
       json_extract_string(j, '$.phone') AS phone,
       json_extract_string(j, '$.website_url') AS website_url,
       json_extract_string(j, '$.state') AS state,
       json_extract_string(j, '$.street') AS street
FROM rec JOIN files USING (source, load_date, file_name)
WHERE readable AND json_type(j) = 'OBJECT'
