-- One candle per venue, symbol and UTC day from the newest fetched page.
WITH e AS (SELECT page_id, venue, pair, timeframe, fetched_at, unnest(candles) AS el FROM candle_pages),
g AS (
  SELECT venue, split_part(pair, '/', 1) AS symbol, split_part(pair, '/', 2) AS quote,
         DATE '1970-01-01' + CAST(floor(el[1] / 86400000) AS INTEGER) AS date, timeframe,
         el[2] AS open, el[3] AS high, el[4] AS low, el[5] AS close, el[6] AS volume, page_id, fetched_at
  FROM e WHERE el IS NOT NULL AND len(el) = 6 AND el[1] IS NOT NULL AND NOT isnan(el[1]))
SELECT venue, symbol, quote, date, timeframe, open, high, low, close, volume, page_id
FROM (SELECT *, row_number() OVER (PARTITION BY venue, symbol, date ORDER BY fetched_at DESC, page_id DESC) AS rn
      FROM g)
WHERE rn = 1
