-- Count and share of ticks per stored symbol.
SELECT CAST(symbol AS VARCHAR) AS value, count(*) AS count,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM price_ticks) AS share
FROM price_ticks GROUP BY symbol
