-- Every landing day's version of the curated table: its rows, and whether it has expired.
WITH ev AS (
  SELECT *, CAST(timezone('UTC', CAST(ingested_at AS TIMESTAMPTZ)) AS DATE) AS day,
         CASE WHEN regexp_matches(event_timestamp, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$')
              THEN try_cast(event_timestamp AS TIMESTAMPTZ) END AS event_ts
  FROM order_events
),
valid AS (
  SELECT order_id, day FROM ev
  WHERE order_id IS NOT NULL AND event_ts IS NOT NULL AND total_amount > 0 AND isfinite(total_amount)
),
first_days AS (SELECT order_id, MIN(day) AS day FROM valid GROUP BY order_id),
days AS (SELECT DISTINCT day AS landing_date FROM ev),
followed AS (SELECT landing_date, LEAD(landing_date) OVER (ORDER BY landing_date) AS next_date, MAX(landing_date) OVER () AS newest FROM days)
SELECT landing_date,
       (SELECT COUNT(*) FROM first_days WHERE day <= landing_date) AS curated_rows,
       COALESCE(next_date <= newest - 30, FALSE) AS expired
FROM followed
