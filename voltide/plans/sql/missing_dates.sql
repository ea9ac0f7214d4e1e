-- Calendar days between each series' first and last stored day with no row.
WITH b AS (SELECT venue, symbol, min(date) AS lo, max(date) AS hi FROM panel_history GROUP BY venue, symbol),
cal AS (SELECT venue, symbol, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b)
SELECT c.venue, c.symbol, c.date FROM cal c
WHERE NOT EXISTS (SELECT 1 FROM panel_history p WHERE p.venue = c.venue AND p.symbol = c.symbol AND p.date = c.date)
