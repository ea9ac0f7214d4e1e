-- Per panel column: mean, sample deviation and values with |z| > 3.
WITH long AS (
  UNPIVOT (SELECT open, high, low, close, volume, fg_index, CAST(trend AS DOUBLE) AS trend FROM panel_history)
  ON open, high, low, close, volume, fg_index, trend INTO NAME column_name VALUE value),
v AS (SELECT * FROM long WHERE NOT isnan(value)),
s AS (SELECT column_name, avg(value) AS mean, stddev_samp(value) AS stddev FROM v GROUP BY column_name)
SELECT s.column_name, s.mean, s.stddev,
       count(*) FILTER (WHERE s.stddev > 0 AND abs((v.value - s.mean) / s.stddev) > 3) AS outliers
FROM s JOIN v USING (column_name) GROUP BY s.column_name, s.mean, s.stddev
