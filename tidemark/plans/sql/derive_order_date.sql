-- Every event row plus the date written in a valid timestamp string.
WITH ev AS (
  SELECT *,
         CASE WHEN regexp_matches(event_timestamp, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$')
              THEN timezone('UTC', try_cast(event_timestamp AS TIMESTAMPTZ)) END AS event_ts
  FROM order_events
)
SELECT order_id, customer_id, event_timestamp, status, total_amount, source_file, ingested_at, CASE WHEN event_ts IS NOT NULL THEN CAST(substr(event_timestamp, 1, 10) AS DATE) END AS order_date FROM ev
