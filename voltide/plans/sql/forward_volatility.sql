-- Sample deviation of the next n log returns, n = 5, 21, 30.
WITH p AS (SELECT DISTINCT * FROM panel_history),
l AS (SELECT venue, symbol, date, close, lag(close) OVER (PARTITION BY venue, symbol ORDER BY date) AS prev FROM p),
r AS (SELECT venue, symbol, date,
             CASE WHEN close > 0 AND prev > 0 AND NOT isnan(close) AND NOT isnan(prev) THEN ln(close / prev) END AS x FROM l),
f AS (SELECT venue, symbol, date,
        count(x) OVER w5 AS c5, stddev_samp(x) OVER w5 AS s5,
        count(x) OVER w21 AS c21, stddev_samp(x) OVER w21 AS s21,
        count(x) OVER w30 AS c30, stddev_samp(x) OVER w30 AS s30
      FROM r
      WINDOW w5 AS (PARTITION BY venue, symbol ORDER BY date ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING),
             w21 AS (PARTITION BY venue, symbol ORDER BY date ROWS BETWEEN 1 FOLLOWING AND 21 FOLLOWING),
             w30 AS (PARTITION BY venue, symbol ORDER BY date ROWS BETWEEN 1 FOLLOWING AND 30 FOLLOWING))
SELECT venue, symbol, date, 5 AS n, CASE WHEN c5 = 5 THEN s5 END AS forward_vol FROM f
UNION ALL SELECT venue, symbol, date, 21, CASE WHEN c21 = 21 THEN s21 END FROM f
UNION ALL SELECT venue, symbol, date, 30, CASE WHEN c30 = 30 THEN s30 END FROM f
