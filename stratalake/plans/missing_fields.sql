-- Contract keys absent from records of readable landed files.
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
),
checked AS (SELECT r.* FROM rec r JOIN files USING (source, load_date, file_name) WHERE readable),
problems AS (
  SELECT source, load_date, file_name, record_index, 'id' AS field, CASE WHEN json_type(j) <> 'OBJECT' OR json_type(j, '$.id') IS NULL THEN 'missing' WHEN json_type(j, '$.id') = 'NULL' THEN 'null' WHEN json_type(j, '$.id') <> 'VARCHAR' THEN 'not_string' END AS problem FROM checked
  UNION ALL SELECT source, load_date, file_name, record_index, 'name' AS field, CASE WHEN json_type(j) <> 'OBJECT' OR json_type(j, '$.name') IS NULL THEN 'missing' WHEN json_type(j, '$.name') = 'NULL' THEN 'null' WHEN json_type(j, '$.name') <> 'VARCHAR' THEN 'not_string' END AS problem FROM checked
  UNION ALL SELECT source, load_date, file_name, record_index, 'brewery_type' AS field, CASE WHEN json_type(j) <> 'OBJECT' OR json_type(j, '$.brewery_type') IS NULL THEN 'missing' WHEN json_type(j, '$.brewery_type') = 'NULL' THEN 'null' WHEN json_type(j, '$.brewery_type') <> 'VARCHAR' THEN 'not_string' END AS problem FROM checked
  UNION ALL SELECT source, load_date, file_name, record_index, 'address_1' AS field, CASE WHEN json_type(j) <> 'OBJECT' OR json_type(j, '$.address_1') IS NULL THEN 'missing' WHEN json_type(j, '$.address_1') = 'NULL' THEN NULL WHEN json_type(j, '$.address_1') <> 'VARCHAR' THEN 'not_string' END AS problem FROM checked
  UNION ALL SELECT source, load_date, file_name, record_index, 'address_2' AS field, CASE WHEN json_type(j) <> 'OBJECT' OR json_type(j, '$.address_2') IS NULL THEN 'missing' WHEN json_type(j, '$.address_2') = 'NULL' THEN NULL WHEN json_type(j, '$.address_2') <> 'VARCHAR' THEN 'not_string' END AS problem FROM checked
  UNION ALL SELECT source, load_date, file_name, record_index, 'address_3' AS field, CASE WHEN json_type(j) <> 'OBJECT' OR json_type(j, '$.address_3') IS NULL THEN 'missing' WHEN json_type(j, '$.address_3') = 'NULL' THEN NULL WHEN json_type(j, '$.address_3') <> 'VARCHAR' THEN 'not_string' END AS problem FROM checked
  UNION ALL SELECT source, load_date, file_name, record_index, 'city' AS field, CASE WHEN json_type(j) <> 'OBJECT' OR json_type(j, '$.city') IS NULL THEN 'missing' WHEN json_type(j, '$.city') = 'NULL' THEN 'null' WHEN json_type(j, '$.city') <> 'VARCHAR' THEN 'not_string' END AS problem FROM checked
  UNION ALL SELECT source, load_date, file_name, record_index, 'state_province' AS field, CASE WHEN json_type(j) <> 'OBJECT' OR json_type(j, '$.state_province') IS NULL THEN 'missing' WHEN json_type(j, '$.state_province') = 'NULL' THEN 'null' WHEN json_type(j, '$.state_province') <> 'VARCHAR' THEN 'not_string' END AS problem FROM checked
  UNION ALL SELECT source, load_date, file_name, record_index, 'postal_code' AS field, CASE WHEN json_type(j) <> 'OBJECT' OR json_type(j, '$.postal_code') IS NULL THEN 'missing' WHEN json_type(j, '$.postal_code') = 'NULL' THEN 'null' WHEN json_type(j, '$.postal_code') <> 'VARCHAR' THEN 'not_string' END AS problem FROM checked
  UNION ALL SELECT source, load_date, file_name, record_index, 'country' AS field, CASE WHEN json_type(j) <> 'OBJECT' OR json_type(j, '$.country') IS NULL THEN 'missing' WHEN json_type(j, '$.country') = 'NULL' THEN 'null' WHEN json_type(j, '$.country') <> 'VARCHAR' THEN 'not_string' END AS problem FROM checked
  UNION ALL SELECT source, load_date, file_name, record_index, 'longitude' AS field, CASE WHEN json_type(j) <> 'OBJECT' OR json_type(j, '$.longitude') IS NULL THEN 'missing' WHEN json_type(j, '$.longitude') = 'NULL' THEN NULL WHEN json_type(j, '$.longitude') <> 'VARCHAR' THEN 'not_string' END AS problem FROM checked
  UNION ALL SELECT source, load_date, file_name, record_index, 'latitude' AS field, CASE WHEN json_type(j) <> 'OBJECT' OR json_type(j, '$.latitude') IS NULL THEN 'missing' WHEN json_type(j, '$.latitude') = 'NULL' THEN NULL WHEN json_type(j, '$.latitude') <> 'VARCHAR' THEN 'not_string' END AS problem FROM checked
  UNION ALL SELECT source, load_date, file_name, record_index, 'phone' AS field, CASE WHEN json_type(j) <> 'OBJECT' OR json_type(j, '$.phone') IS NULL THEN 'missing' WHEN json_type(j, '$.phone') = 'NULL' THEN NULL WHEN json_type(j, '$.phone') <> 'VARCHAR' THEN 'not_string' END AS problem FROM checked
  UNION ALL SELECT source, load_date, file_name, record_index, 'website_url' AS field, CASE WHEN json_type(j) <> 'OBJECT' OR json_type(j, '$.website_url') IS NULL THEN 'missing' WHEN json_type(j, '$.website_url') = 'NULL' THEN NULL WHEN json_type(j, '$.website_url') <> 'VARCHAR' THEN 'not_string' END AS problem FROM checked
  UNION ALL SELECT source, load_date, file_name, record_index, 'state' AS field, CASE WHEN json_type(j) <> 'OBJECT' OR json_type(j, '$.state') IS NULL THEN 'missing' WHEN json_type(j, '$.state') = 'NULL' THEN 'null' WHEN json_type(j, '$.state') <> 'VARCHAR' THEN 'not_string' END AS problem FROM checked
  UNION ALL SELECT source, load_date, file_name, record_index, 'street' AS field, CASE WHEN json_type(j) <> 'OBJECT' OR json_type(j, '$.street') IS NULL THEN 'missing' WHEN json_type(j, '$.street') = 'NULL' THEN NULL WHEN json_type(j, '$.street') <> 'VARCHAR' THEN 'not_string' END AS problem FROM checked
)
SELECT source, load_date, file_name, record_index, field FROM problems WHERE problem = 'missing'
