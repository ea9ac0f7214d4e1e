-- First and last five rows of every panel series.
WITH p AS (SELECT DISTINCT * FROM panel_history),
r AS (SELECT *, row_number() OVER (PARTITION BY venue, symbol ORDER BY date) - 1 AS h,
             row_number() OVER (PARTITION BY venue, symbol ORDER BY date DESC) - 1 AS t FROM p)
SELECT venue, symbol, 'head' AS end_name, CAST(h AS INTEGER) AS pos, date, open, high, low, close, volume, fg_index, trend FROM r WHERE h < 5
UNION ALL
SELECT venue, symbol, 'tail' AS end_name, CAST(t AS INTEGER) AS pos, date, open, high, low, close, volume, fg_index, trend FROM r WHERE t < 5
