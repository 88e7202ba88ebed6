-- Counts of consecutive status pairs over each order's versions.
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
),
versions AS (
  SELECT order_id, customer_id, event_timestamp, status, total_amount, event_ts AS valid_from,
         lead(event_ts) OVER (PARTITION BY order_id ORDER BY event_ts) AS valid_to
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id, event_ts ORDER BY event_ts DESC NULLS LAST, status DESC NULLS LAST, total_amount DESC NULLS LAST, customer_id DESC NULLS LAST, event_timestamp DESC NULLS LAST) AS rn FROM valid)
  WHERE rn = 1
)
SELECT from_status, to_status, count(*) AS transitions
FROM (SELECT lag(status) OVER (PARTITION BY order_id ORDER BY valid_from) AS from_status, status AS to_status
      FROM versions)
GROUP BY 1, 2
