-- Every copy of each fully repeated tick row.
WITH g AS (
  SELECT tick_id, venue, symbol, ts, price, volume, received_at, count(*) AS copies
  FROM price_ticks GROUP BY ALL HAVING count(*) > 1)
SELECT tick_id, venue, symbol, ts, price, volume, received_at, copies
FROM (SELECT *, unnest(range(copies)) AS i FROM g)
