-- Incoming valid events older than the state the curated table already holds.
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
, cur AS (
  SELECT order_id, event_timestamp,
         CASE WHEN regexp_matches(event_timestamp, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$')
              THEN timezone('UTC', try_cast(event_timestamp AS TIMESTAMPTZ)) END AS cur_ts
  FROM curated_orders
),
state AS (
  SELECT order_id, cur_ts, event_timestamp AS current_event_timestamp
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY cur_ts DESC, event_timestamp DESC) AS rn
        FROM cur WHERE cur_ts IS NOT NULL)
  WHERE rn = 1
)
SELECT v.order_id, v.event_timestamp, v.status, v.total_amount, s.current_event_timestamp
FROM valid v JOIN state s ON s.order_id = v.order_id
WHERE v.event_ts < s.cur_ts
