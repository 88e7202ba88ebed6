-- Hours from the earliest valid CREATED to the earliest valid SHIPPED event per order.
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
SELECT order_id, created_at, shipped_at,
       (epoch_us(shipped_at) - epoch_us(created_at)) / 3600000000.0 AS hours
FROM (SELECT order_id,
             min(event_ts) FILTER (WHERE status = 'CREATED') AS created_at,
             min(event_ts) FILTER (WHERE status = 'SHIPPED') AS shipped_at
      FROM valid GROUP BY order_id)
WHERE created_at IS NOT NULL AND shipped_at IS NOT NULL
