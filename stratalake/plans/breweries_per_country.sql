-- Silver rows per country and share of all rows.
WITH day AS (SELECT max(load_date) AS d FROM brewery_records),
parsed AS (
  SELECT try(json(record)) AS j FROM brewery_records WHERE load_date = (SELECT d FROM day)
),
objects AS (SELECT j FROM parsed WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'),
fields AS (
  SELECT
    json_extract_string(j, '$.id') AS id,
    json_extract_string(j, '$.name') AS name,
    json_extract_string(j, '$.brewery_type') AS brewery_type,
    lower(trim(regexp_replace(json_extract_string(j, '$.address_1'), '[^A-Za-z0-9 ]', '', 'g'))) AS address_1,
    lower(trim(regexp_replace(json_extract_string(j, '$.address_2'), '[^A-Za-z0-9 ]', '', 'g'))) AS address_2,
    lower(trim(regexp_replace(json_extract_string(j, '$.address_3'), '[^A-Za-z0-9 ]', '', 'g'))) AS address_3,
    lower(trim(regexp_replace(json_extract_string(j, '$.city'), '[^A-Za-z0-9 ]', '', 'g'))) AS city,
    json_extract_string(j, '$.postal_code') AS postal_code,
    nullif(lower(trim(regexp_replace(json_extract_string(j, '$.country'), '[^A-Za-z0-9 ]', '', 'g'))), '') AS country,
    try_cast(replace(trim(json_extract_string(j, '$.longitude')), ',', '.') AS FLOAT)::DOUBLE AS lon,
    try_cast(replace(trim(json_extract_string(j, '$.latitude')), ',', '.') AS FLOAT)::DOUBLE AS lat,
    json_extract_string(j, '$.phone') AS phone,
    json_extract_string(j, '$.website_url') AS website_url,
    lower(trim(regexp_replace(json_extract_string(j, '$.state'), '[^A-Za-z0-9 ]', '', 'g'))) AS state,
    lower(trim(regexp_replace(json_extract_string(j, '$.street'), '[^A-Za-z0-9 ]', '', 'g'))) AS street
  FROM objects
),
silver AS (
SELECT DISTINCT
  id, name, brewery_type, address_1, address_2, address_3, city, postal_code, country,
  CASE WHEN lon IS NULL THEN NULL WHEN isnan(lon) OR lon < -180 OR lon > 180 THEN 0.0 ELSE lon END AS longitude,
  CASE WHEN lat IS NULL THEN NULL WHEN isnan(lat) OR lat < -90 OR lat > 90 THEN 0.0 ELSE lat END AS latitude,
  phone, website_url, state, street,
  ((SELECT d FROM day) + INTERVAL 1 DAY)::TIMESTAMP AS last_updated_silver
FROM fields
)
SELECT country, count(*) AS breweries, count(*) / sum(count(*)) OVER () AS share
FROM silver GROUP BY country
