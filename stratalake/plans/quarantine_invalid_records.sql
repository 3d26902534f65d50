-- Each distinct stored row with its copies and the first contract problem, if any.
WITH d AS (
  SELECT source, load_date, page, pos, fetched_at, record, count(*) AS copies
  FROM brewery_records GROUP BY ALL
),
p AS (SELECT *, try(json(record)) AS j FROM d)
SELECT source, load_date, page, pos, fetched_at, copies,
  CASE WHEN j IS NULL THEN 'unparsable'
       WHEN json_type(j) <> 'OBJECT' THEN 'not_object'
       WHEN json_type(j, '$.id') IS NULL OR json_type(j, '$.name') IS NULL OR json_type(j, '$.brewery_type') IS NULL OR json_type(j, '$.address_1') IS NULL OR json_type(j, '$.address_2') IS NULL OR json_type(j, '$.address_3') IS NULL OR json_type(j, '$.city') IS NULL OR json_type(j, '$.state_province') IS NULL OR json_type(j, '$.postal_code') IS NULL OR json_type(j, '$.country') IS NULL OR json_type(j, '$.longitude') IS NULL OR json_type(j, '$.latitude') IS NULL OR json_type(j, '$.phone') IS NULL OR json_type(j, '$.website_url') IS NULL OR json_type(j, '$.state') IS NULL OR json_type(j, '$.street') IS NULL THEN 'missing_key'
       WHEN json_type(j, '$.id') NOT IN ('VARCHAR', 'NULL') OR json_type(j, '$.name') NOT IN ('VARCHAR', 'NULL') OR json_type(j, '$.brewery_type') NOT IN ('VARCHAR', 'NULL') OR json_type(j, '$.address_1') NOT IN ('VARCHAR', 'NULL') OR json_type(j, '$.address_2') NOT IN ('VARCHAR', 'NULL') OR json_type(j, '$.address_3') NOT IN ('VARCHAR', 'NULL') OR json_type(j, '$.city') NOT IN ('VARCHAR', 'NULL') OR json_type(j, '$.state_province') NOT IN ('VARCHAR', 'NULL') OR json_type(j, '$.postal_code') NOT IN ('VARCHAR', 'NULL') OR json_type(j, '$.country') NOT IN ('VARCHAR', 'NULL') OR json_type(j, '$.longitude') NOT IN ('VARCHAR', 'NULL') OR json_type(j, '$.latitude') NOT IN ('VARCHAR', 'NULL') OR json_type(j, '$.phone') NOT IN ('VARCHAR', 'NULL') OR json_type(j, '$.website_url') NOT IN ('VARCHAR', 'NULL') OR json_type(j, '$.state') NOT IN ('VARCHAR', 'NULL') OR json_type(j, '$.street') NOT IN ('VARCHAR', 'NULL') THEN 'bad_type'
       WHEN json_type(j, '$.id') = 'NULL' OR json_type(j, '$.name') = 'NULL' OR json_type(j, '$.brewery_type') = 'NULL' OR json_type(j, '$.city') = 'NULL' OR json_type(j, '$.state_province') = 'NULL' OR json_type(j, '$.postal_code') = 'NULL' OR json_type(j, '$.country') = 'NULL' OR json_type(j, '$.state') = 'NULL' THEN 'null_required' END AS reason
FROM p
