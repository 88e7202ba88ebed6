-- Distinct valid events that landed after a newer event of the same order had landed.
WITH ev AS (
  SELECT *,
         CASE WHEN regexp_matches(event_timestamp, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$')
              THEN timezone('UTC', try_cast(event_timestamp AS TIMESTAMPTZ)) END AS event_ts
  FROM order_events
),
valid AS (
  SELECT * FROM ev
  WHERE order_id IS NOT NULL AND event_ts IS NOT NULL
    AND total_amount > 0 AND isfinite(total_amount)
)
SELECT DISTINCT e.order_id, e.customer_id, e.event_timestamp, e.status, e.total_amount, e.source_file, e.ingested_at
FROM valid e
WHERE EXISTS (SELECT 1 FROM valid f
              WHERE f.order_id = e.order_id AND f.event_ts > e.event_ts AND f.ingested_at < e.ingested_at)
