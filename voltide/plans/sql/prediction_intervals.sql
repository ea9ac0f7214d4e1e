-- Served intervals recomputed at the 95% level, rounded half-even to 4 decimals.
-- Values are first taken as whole units of 1e-10, so that ties are exact.
WITH units AS (
  SELECT prediction_id, kind, CAST(round(volatility * 1e10) AS BIGINT) AS mid,
         CAST(round((volatility - (high - low) / 2) * 1e10) AS BIGINT) AS lower_end,
         CAST(round((volatility + (high - low) / 2) * 1e10) AS BIGINT) AS upper_end
  FROM served_predictions)
SELECT prediction_id, kind,
       ((mid - (mid % 1000000 + 1000000) % 1000000) // 1000000 + CASE WHEN (mid % 1000000 + 1000000) % 1000000 > 500000 OR ((mid % 1000000 + 1000000) % 1000000 = 500000 AND ((mid - (mid % 1000000 + 1000000) % 1000000) // 1000000) % 2 <> 0) THEN 1 ELSE 0 END) / 10000.0 AS volatility,
       ((lower_end - (lower_end % 1000000 + 1000000) % 1000000) // 1000000 + CASE WHEN (lower_end % 1000000 + 1000000) % 1000000 > 500000 OR ((lower_end % 1000000 + 1000000) % 1000000 = 500000 AND ((lower_end - (lower_end % 1000000 + 1000000) % 1000000) // 1000000) % 2 <> 0) THEN 1 ELSE 0 END) / 10000.0 AS low,
       ((upper_end - (upper_end % 1000000 + 1000000) % 1000000) // 1000000 + CASE WHEN (upper_end % 1000000 + 1000000) % 1000000 > 500000 OR ((upper_end % 1000000 + 1000000) % 1000000 = 500000 AND ((upper_end - (upper_end % 1000000 + 1000000) % 1000000) // 1000000) % 2 <> 0) THEN 1 ELSE 0 END) / 10000.0 AS high
FROM units
