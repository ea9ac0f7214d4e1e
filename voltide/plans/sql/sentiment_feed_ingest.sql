-- One readable reading per index and UTC day; latest fetch, then larger id.
WITH once AS (SELECT DISTINCT * FROM sentiment_feed),
good AS (
  SELECT reading_id, index_name, value_classification, fetched_at,
         CAST(trim(value) AS DOUBLE) AS v,
         DATE '1970-01-01' + CAST(floor(CAST(trim("timestamp") AS BIGINT) / 86400) AS INTEGER) AS date
  FROM once
  WHERE regexp_full_match(trim(value), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
    AND regexp_full_match(trim("timestamp"), '[+-]?[0-9]+'))
SELECT index_name, date, v AS value, value_classification, reading_id
FROM (SELECT *, row_number() OVER (PARTITION BY index_name, date ORDER BY fetched_at DESC, reading_id DESC) AS rn
      FROM good)
WHERE rn = 1
