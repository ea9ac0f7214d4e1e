-- Every calendar day of each panel series with each column carried forward.
WITH p AS (SELECT DISTINCT * FROM panel_history),
b AS (SELECT venue, symbol, min(date) AS lo, max(date) AS hi FROM p GROUP BY venue, symbol),
cal AS (SELECT venue, symbol, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b),
j AS (SELECT c.venue, c.symbol, c.date, p.date IS NULL AS filled,
             p.open, p.high, p.low, p.close, p.volume, p.fg_index, p.trend
      FROM cal c LEFT JOIN p ON p.venue = c.venue AND p.symbol = c.symbol AND p.date = c.date)
SELECT venue, symbol, date, filled,
       last_value(open IGNORE NULLS) OVER w AS open, last_value(high IGNORE NULLS) OVER w AS high,
       last_value(low IGNORE NULLS) OVER w AS low, last_value(close IGNORE NULLS) OVER w AS close,
       last_value(volume IGNORE NULLS) OVER w AS volume, last_value(fg_index IGNORE NULLS) OVER w AS fg_index,
       last_value(trend IGNORE NULLS) OVER w AS trend
FROM j
WINDOW w AS (PARTITION BY venue, symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
