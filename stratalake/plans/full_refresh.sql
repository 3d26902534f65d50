-- Gold of the latest load date over the sources whose load scored 0.
WITH scores AS (
WITH totals AS (
  SELECT source, load_date,
         try_cast(trim(json_extract_string(arg_max(body, requested_at), '$.total')) AS BIGINT) AS total
  FROM api_meta WHERE status = 200 GROUP BY source, load_date
),
placed AS (
  SELECT source, load_date, record,
         row_number() OVER (PARTITION BY source, load_date ORDER BY page, pos, fetched_at) - 1 AS i
  FROM brewery_records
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
),
bad AS (SELECT DISTINCT source, load_date FROM problems WHERE problem IS NOT NULL),
landed AS (SELECT source, load_date, sum(n_records) FILTER (WHERE readable) AS landed FROM files GROUP BY ALL),
pairs AS (SELECT DISTINCT source, load_date FROM brewery_records)
SELECT p.source, p.load_date, t.total, CAST(coalesce(l.landed, 0) AS BIGINT) AS landed,
       CAST(CASE WHEN t.total IS NULL OR t.total <> coalesce(l.landed, 0) THEN 1 ELSE 0 END AS INTEGER) AS count_flag,
       CAST(CASE WHEN b.source IS NULL THEN 0 ELSE 1 END AS INTEGER) AS type_flag,
       CAST((CASE WHEN t.total IS NULL OR t.total <> coalesce(l.landed, 0) THEN 1 ELSE 0 END)
            + (CASE WHEN b.source IS NULL THEN 0 ELSE 1 END) AS INTEGER) AS score
FROM pairs p LEFT JOIN totals t USING (source, load_date) LEFT JOIN landed l USING (source, load_date)
LEFT JOIN bad b USING (source, load_date)
),
parsed AS (
  SELECT source, load_date, page, pos, fetched_at, try(json(record)) AS j FROM brewery_records
),
objects AS (
  SELECT *, try_cast(replace(trim(json_extract_string(j, '$.longitude')), ',', '.') AS FLOAT)::DOUBLE AS lon,
            try_cast(replace(trim(json_extract_string(j, '$.latitude')), ',', '.') AS FLOAT)::DOUBLE AS lat
  FROM parsed WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
),
cleaned AS (
  SELECT source, load_date, page, pos, fetched_at, json_type(j, '$.id') = 'VARCHAR' AS string_id,
    json_extract_string(j, '$.id') AS id,
    json_extract_string(j, '$.name') AS name,
    json_extract_string(j, '$.brewery_type') AS brewery_type,
    lower(trim(regexp_replace(json_extract_string(j, '$.address_1'), '[^A-Za-z0-9 ]', '', 'g'))) AS address_1,
    lower(trim(regexp_replace(json_extract_string(j, '$.address_2'), '[^A-Za-z0-9 ]', '', 'g'))) AS address_2,
    lower(trim(regexp_replace(json_extract_string(j, '$.address_3'), '[^A-Za-z0-9 ]', '', 'g'))) AS address_3,
    lower(trim(regexp_replace(json_extract_string(j, '$.city'), '[^A-Za-z0-9 ]', '', 'g'))) AS city,
    json_extract_string(j, '$.postal_code') AS postal_code,
    nullif(lower(trim(regexp_replace(json_extract_string(j, '$.country'), '[^A-Za-z0-9 ]', '', 'g'))), '') AS country,
    CASE WHEN lon IS NULL THEN NULL WHEN isnan(lon) OR lon < -180 OR lon > 180 THEN 0.0 ELSE lon END AS longitude,
    CASE WHEN lat IS NULL THEN NULL WHEN isnan(lat) OR lat < -90 OR lat > 90 THEN 0.0 ELSE lat END AS latitude,
    json_extract_string(j, '$.phone') AS phone,
    json_extract_string(j, '$.website_url') AS website_url,
    lower(trim(regexp_replace(json_extract_string(j, '$.state'), '[^A-Za-z0-9 ]', '', 'g'))) AS state,
    lower(trim(regexp_replace(json_extract_string(j, '$.street'), '[^A-Za-z0-9 ]', '', 'g'))) AS street
  FROM objects
),
day AS (SELECT max(load_date) AS d FROM brewery_records),
silver AS (
  SELECT DISTINCT id, name, brewery_type, address_1, address_2, address_3, city, postal_code, country, longitude, latitude, phone, website_url, state, street FROM cleaned c
  WHERE c.load_date = (SELECT d FROM day)
    AND c.source IN (SELECT source FROM scores WHERE load_date = (SELECT d FROM day) AND score = 0)
)
SELECT brewery_type, country, state, city, CAST(count(*) AS INTEGER) AS breweries_count,
       ((SELECT d FROM day) + INTERVAL 1 DAY)::TIMESTAMP AS last_updated_gold
FROM silver GROUP BY ALL
