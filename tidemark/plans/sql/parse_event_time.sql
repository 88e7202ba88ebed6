-- Every event row plus its UTC instant, null when the string is not an ISO-8601 instant.
WITH ev AS (
  SELECT *,
         CASE WHEN regexp_matches(event_timestamp, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$')
              THEN timezone('UTC', try_cast(event_timestamp AS TIMESTAMPTZ)) END AS event_ts
  FROM order_events
)
SELECT order_id, customer_id, event_timestamp, status, total_amount, source_file, ingested_at, event_ts FROM ev
