-- Stored panel against its candle source, per series, over all rows.
WITH p AS (SELECT DISTINCT venue, symbol, date, open, high, low, close, volume FROM panel_history),
e AS (SELECT page_id, venue, pair, fetched_at, unnest(candles) AS el FROM candle_pages),
g AS (
  SELECT venue, split_part(pair, '/', 1) AS symbol, DATE '1970-01-01' + CAST(floor(el[1] / 86400000) AS INTEGER) AS date,
         el[2] AS open, el[3] AS high, el[4] AS low, el[5] AS close, el[6] AS volume, page_id, fetched_at
  FROM e WHERE el IS NOT NULL AND len(el) = 6 AND el[1] IS NOT NULL AND NOT isnan(el[1])),
s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY venue, symbol, date ORDER BY fetched_at DESC, page_id DESC) AS rn FROM g) WHERE rn = 1),
j AS (SELECT coalesce(p.venue, s.venue) AS venue, coalesce(p.symbol, s.symbol) AS symbol,
             p.date IS NOT NULL AS in_p, s.date IS NOT NULL AS in_s,
             CAST(p.open IS DISTINCT FROM s.open AS INTEGER) + CAST(p.high IS DISTINCT FROM s.high AS INTEGER)
             + CAST(p.low IS DISTINCT FROM s.low AS INTEGER) + CAST(p.close IS DISTINCT FROM s.close AS INTEGER)
             + CAST(p.volume IS DISTINCT FROM s.volume AS INTEGER) AS diff
      FROM p FULL OUTER JOIN s ON p.venue = s.venue AND p.symbol = s.symbol AND p.date = s.date)
SELECT venue, symbol, count(*) FILTER (WHERE in_p) AS panel_rows, count(*) FILTER (WHERE in_s) AS source_rows,
       count(*) FILTER (WHERE in_p AND in_s) AS matched, count(*) FILTER (WHERE in_p AND NOT in_s) AS only_panel,
       count(*) FILTER (WHERE in_s AND NOT in_p) AS only_source,
       coalesce(sum(diff) FILTER (WHERE in_p AND in_s), 0) AS mismatched_cells
FROM j GROUP BY venue, symbol
