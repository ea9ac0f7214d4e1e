-- Each tick day with the latest main sentiment reading dated on or before it.
WITH once AS (SELECT DISTINCT * FROM sentiment_feed WHERE index_name = 'crypto_fear_greed'),
good AS (
  SELECT reading_id, fetched_at, CAST(trim(value) AS DOUBLE) AS v,
         DATE '1970-01-01' + CAST(floor(CAST(trim("timestamp") AS BIGINT) / 86400) AS INTEGER) AS date
  FROM once WHERE regexp_full_match(trim(value), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
    AND regexp_full_match(trim("timestamp"), '[+-]?[0-9]+')),
s AS (SELECT date, v FROM (SELECT *, row_number() OVER (PARTITION BY date ORDER BY fetched_at DESC, reading_id DESC) AS rn FROM good) WHERE rn = 1),
d AS (SELECT DISTINCT venue, symbol, CAST(ts AS DATE) AS date FROM price_ticks)
SELECT d.venue, d.symbol, d.date, s.v AS fg_index, s.date AS fg_date
FROM d ASOF LEFT JOIN s ON d.date >= s.date
