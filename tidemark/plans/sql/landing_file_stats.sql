-- Per landed file: landing time, rows, valid rows, distinct orders and event-time range.
WITH ev AS (
  SELECT *,
         CASE WHEN regexp_matches(event_timestamp, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$')
              THEN timezone('UTC', try_cast(event_timestamp AS TIMESTAMPTZ)) END AS event_ts
  FROM order_events
)
, flagged AS (
  SELECT *, (order_id IS NOT NULL AND event_ts IS NOT NULL AND total_amount > 0 AND isfinite(total_amount)) AS ok
  FROM ev
)
SELECT source_file, min(ingested_at) AS ingested_at, count(*) AS rows,
       count(*) FILTER (WHERE ok) AS valid_rows, count(DISTINCT order_id) AS distinct_orders,
       min(event_ts) FILTER (WHERE ok) AS min_event_ts, max(event_ts) FILTER (WHERE ok) AS max_event_ts
FROM flagged
GROUP BY source_file
