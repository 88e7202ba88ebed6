-- Every invalid event row with the first test it fails.
WITH ev AS (
  SELECT *,
         CASE WHEN regexp_matches(event_timestamp, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$')
              THEN timezone('UTC', try_cast(event_timestamp AS TIMESTAMPTZ)) END AS event_ts
  FROM order_events
)
SELECT * FROM (
  SELECT order_id, customer_id, event_timestamp, status, total_amount, source_file, ingested_at,
         CASE WHEN order_id IS NULL THEN 'missing_order_id'
              WHEN event_ts IS NULL THEN 'bad_timestamp'
              WHEN NOT coalesce(total_amount > 0 AND isfinite(total_amount), false) THEN 'bad_amount' END AS reason
  FROM ev)
WHERE reason IS NOT NULL
