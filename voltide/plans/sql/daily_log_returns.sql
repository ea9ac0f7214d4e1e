-- Log return of the close between consecutive stored rows of each series.
WITH p AS (SELECT DISTINCT * FROM panel_history),
l AS (SELECT *, lag(close) OVER (PARTITION BY venue, symbol ORDER BY date) AS prev FROM p)
SELECT venue, symbol, date, close,
       CASE WHEN close > 0 AND prev > 0 AND NOT isnan(close) AND NOT isnan(prev) THEN ln(close / prev) END AS log_return
FROM l
