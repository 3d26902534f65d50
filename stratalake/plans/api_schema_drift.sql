-- Fields and JSON types found in exactly one of two loads in a row of a source.
WITH loads AS (
  SELECT source, load_date, lag(load_date) OVER (PARTITION BY source ORDER BY load_date) AS before
  FROM (SELECT DISTINCT source, load_date FROM brewery_records)
),
objects AS (
  SELECT source, load_date, j FROM (SELECT source, load_date, try(json(record)) AS j FROM brewery_records) WHERE json_type(j) = 'OBJECT'
),
fields AS (
  SELECT source, load_date, f.key AS field,
         CASE f.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                     WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type
  FROM objects, json_each(j) f
),
seen AS (SELECT source, load_date, field, json_type, count(*) AS records FROM fields GROUP BY ALL),
now AS (SELECT l.source, l.load_date, field, json_type, records FROM loads l JOIN seen s ON s.source = l.source AND s.load_date = l.load_date WHERE before IS NOT NULL),
past AS (SELECT l.source, l.load_date, field, json_type, records FROM loads l JOIN seen s ON s.source = l.source AND s.load_date = l.before)
SELECT *, 'appeared' AS change FROM now ANTI JOIN past USING (source, load_date, field, json_type)
UNION ALL BY NAME
SELECT *, 'vanished' AS change FROM past ANTI JOIN now USING (source, load_date, field, json_type)
