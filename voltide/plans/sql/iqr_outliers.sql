-- Per panel column: quartiles, 1.5 IQR fences and values strictly outside.
WITH long AS (
  UNPIVOT (SELECT open, high, low, close, volume, fg_index, CAST(trend AS DOUBLE) AS trend FROM panel_history)
  ON open, high, low, close, volume, fg_index, trend INTO NAME column_name VALUE value),
v AS (SELECT * FROM long WHERE NOT isnan(value)),
q AS (SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM v GROUP BY column_name),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
SELECT f.column_name, f.q1, f.q3, f.lower, f.upper,
       count(*) FILTER (WHERE v.value < f.lower OR v.value > f.upper) AS outliers
FROM f JOIN v USING (column_name) GROUP BY f.column_name, f.q1, f.q3, f.lower, f.upper
