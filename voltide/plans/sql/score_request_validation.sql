-- Normalised requests with accepted flag and quarantine reason.
WITH n AS (
  SELECT request_id, venue, upper(trim(symbol)) AS symbol_norm, as_of, requested_at,
         CASE WHEN regexp_full_match(as_of, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(as_of AS DATE) END AS as_of_date
  FROM score_requests),
r AS (SELECT *, CASE WHEN as_of_date IS NOT NULL THEN row_number() OVER (
        PARTITION BY venue, symbol_norm, as_of_date ORDER BY requested_at, request_id) END AS rn FROM n)
SELECT request_id, venue, symbol_norm, as_of_date,
       (as_of_date IS NOT NULL AND rn = 1) AS accepted,
       CASE WHEN as_of IS NULL THEN 'missing_date' WHEN as_of_date IS NULL THEN 'bad_date'
            WHEN rn > 1 THEN 'retry' END AS reason
FROM r
