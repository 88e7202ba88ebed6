-- Orders whose state at the end of each UTC day is CREATED, looked up anew for every day.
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
days AS (SELECT DISTINCT CAST(event_ts AS DATE) AS day FROM valid),
states AS (
  SELECT d.day, v.status, v.total_amount,
         row_number() OVER (PARTITION BY d.day, v.order_id ORDER BY event_ts DESC NULLS LAST, status DESC NULLS LAST, total_amount DESC NULLS LAST, customer_id DESC NULLS LAST, event_timestamp DESC NULLS LAST) AS rn
  FROM days d JOIN valid v ON CAST(v.event_ts AS DATE) <= d.day
)
SELECT day, count(*) FILTER (WHERE status = 'CREATED') AS open_orders,
       coalesce(CAST(sum(CAST(total_amount AS DECIMAL(38, 2))) FILTER (WHERE status = 'CREATED') AS DOUBLE), 0) AS open_amount
FROM states WHERE rn = 1 GROUP BY day
