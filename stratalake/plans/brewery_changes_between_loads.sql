-- Ids added, removed or changed between the two latest load dates.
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
days AS (SELECT DISTINCT load_date FROM brewery_records ORDER BY load_date DESC LIMIT 2),
d1 AS (SELECT min(load_date) AS d FROM days), d2 AS (SELECT max(load_date) AS d FROM days),
a AS (SELECT DISTINCT id, name, brewery_type, address_1, address_2, address_3, city, postal_code, country, longitude, latitude, phone, website_url, state, street FROM cleaned WHERE string_id AND load_date = (SELECT d FROM d1)),
b AS (SELECT DISTINCT id, name, brewery_type, address_1, address_2, address_3, city, postal_code, country, longitude, latitude, phone, website_url, state, street FROM cleaned WHERE string_id AND load_date = (SELECT d FROM d2)),
diff AS (SELECT id FROM (SELECT * FROM a EXCEPT SELECT * FROM b) UNION SELECT id FROM (SELECT * FROM b EXCEPT SELECT * FROM a))
SELECT id, CASE WHEN id NOT IN (SELECT id FROM a) THEN 'added'
                WHEN id NOT IN (SELECT id FROM b) THEN 'removed' ELSE 'changed' END AS change
FROM diff
