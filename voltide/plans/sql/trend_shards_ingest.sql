-- One search-interest value per keyword and day; the earliest shard wins.
WITH c AS (
  SELECT file_name, line_no, regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\s+$', '') AS t
  FROM trend_lines),
d AS (
  SELECT split_part(file_name, '/', 1) AS keyword,
         TRY_CAST(regexp_extract(t, '^([0-9]{4}-[0-9]{2}-[0-9]{2}),(<1|[0-9]+)$', 1) AS DATE) AS date,
         regexp_extract(t, '^([0-9]{4}-[0-9]{2}-[0-9]{2}),(<1|[0-9]+)$', 2) AS v,
         file_name AS shard,
         CAST(regexp_extract(file_name, '([0-9]{4})_([12])\.csv$', 1) AS INTEGER) AS y,
         CAST(regexp_extract(file_name, '([0-9]{4})_([12])\.csv$', 2) AS INTEGER) AS h,
         line_no
  FROM c WHERE regexp_matches(t, '^([0-9]{4}-[0-9]{2}-[0-9]{2}),(<1|[0-9]+)$'))
SELECT keyword, date, CASE WHEN v = '<1' THEN 0 ELSE CAST(v AS BIGINT) END AS interest, shard
FROM (SELECT *, row_number() OVER (PARTITION BY keyword, date ORDER BY y, h, shard, line_no) AS rn
      FROM d WHERE date IS NOT NULL)
WHERE rn = 1
