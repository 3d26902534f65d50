-- Maximal runs of consecutive load dates with the same set of records per id.
WITH parsed AS (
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
dates AS (SELECT load_date, row_number() OVER (ORDER BY load_date) AS di FROM (SELECT DISTINCT load_date FROM brewery_records)),
recs AS (SELECT DISTINCT load_date, id, name, brewery_type, address_1, address_2, address_3, city, postal_code, country, longitude, latitude, phone, website_url, state, street FROM cleaned WHERE string_id),
versions AS (
  SELECT id, load_date, count(*) AS records,
         list_sort(list(to_json(struct_pack(name, brewery_type, address_1, address_2, address_3, city, postal_code,
                                            country, longitude, latitude, phone, website_url, state, street)))) AS content
  FROM recs GROUP BY id, load_date
),
seq AS (
  SELECT v.*, d.di, lag(d.di) OVER (PARTITION BY id ORDER BY d.di) AS prev_di,
         lag(content) OVER (PARTITION BY id ORDER BY d.di) AS prev_content
  FROM versions v JOIN dates d USING (load_date)
),
runs AS (
  SELECT *, sum(CASE WHEN prev_di = di - 1 AND prev_content = content THEN 0 ELSE 1 END)
              OVER (PARTITION BY id ORDER BY di ROWS UNBOUNDED PRECEDING) AS version
  FROM seq
)
SELECT id, min(load_date) AS valid_from, max(load_date) AS valid_to, CAST(version AS INTEGER) AS version,
       CAST(any_value(records) AS INTEGER) AS records
FROM runs GROUP BY id, version
