-- Daily OHLCV per venue and symbol from the latest version of each tick.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY venue, symbol, ts ORDER BY received_at DESC, tick_id DESC) AS rn
  FROM price_ticks),
t AS (SELECT * FROM ranked WHERE rn = 1 AND price IS NOT NULL AND NOT isnan(price) AND price > 0)
SELECT venue, symbol, CAST(ts AS DATE) AS date,
       arg_min(price, ts) AS open, max(price) AS high, min(price) AS low, arg_max(price, ts) AS close,
       sum(volume) AS volume, count(*) AS ticks
FROM t GROUP BY venue, symbol, CAST(ts AS DATE)
