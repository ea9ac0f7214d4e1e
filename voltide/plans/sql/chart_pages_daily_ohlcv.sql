-- Daily OHLCV per coin from paired price and volume points, newest page per point.
WITH pr AS (SELECT page_id, coin, vs_currency, fetched_at, unnest(prices) AS e FROM chart_pages),
vo AS (SELECT page_id, unnest(total_volumes) AS e FROM chart_pages),
p AS (SELECT page_id, coin, vs_currency, fetched_at, CAST(e[1] AS BIGINT) AS ms, e[2] AS price
      FROM pr WHERE e IS NOT NULL AND len(e) = 2 AND e[1] IS NOT NULL),
v AS (SELECT page_id, CAST(e[1] AS BIGINT) AS ms, e[2] AS volume FROM vo WHERE e IS NOT NULL AND len(e) = 2 AND e[1] IS NOT NULL),
j AS (SELECT p.*, v.volume FROM p JOIN v USING (page_id, ms)),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY coin, vs_currency, ms ORDER BY fetched_at DESC, page_id DESC) AS rn FROM j)
      WHERE rn = 1 AND price > 0 AND NOT isnan(price))
SELECT coin, vs_currency, DATE '1970-01-01' + CAST(floor(ms / 86400000) AS INTEGER) AS date,
       arg_min(price, ms) AS open, max(price) AS high, min(price) AS low, arg_max(price, ms) AS close,
       sum(volume) AS volume, count(*) AS ticks
FROM w GROUP BY ALL
