-- Orders inserted or changed by what landed from 15 to 21 February 2024.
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
before AS (
  SELECT *
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY event_ts DESC NULLS LAST, status DESC NULLS LAST, total_amount DESC NULLS LAST, customer_id DESC NULLS LAST, event_timestamp DESC NULLS LAST) AS rn
        FROM valid WHERE ingested_at < TIMESTAMPTZ '2024-02-15 00:00:00+00')
  WHERE rn = 1
),
later AS (
  SELECT *
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY event_ts DESC NULLS LAST, status DESC NULLS LAST, total_amount DESC NULLS LAST, customer_id DESC NULLS LAST, event_timestamp DESC NULLS LAST) AS rn
        FROM valid WHERE ingested_at < TIMESTAMPTZ '2024-02-22 00:00:00+00')
  WHERE rn = 1
)
SELECT n.order_id, CASE WHEN o.order_id IS NULL THEN 'inserted' ELSE 'updated' END AS change_type,
       n.customer_id, n.event_timestamp, n.status, n.total_amount,
       CAST(substr(n.event_timestamp, 1, 10) AS DATE) AS order_date,
       o.status AS previous_status, o.total_amount AS previous_total_amount,
       CAST(substr(o.event_timestamp, 1, 10) AS DATE) AS previous_order_date
FROM later n LEFT JOIN before o ON n.order_id = o.order_id
WHERE o.order_id IS NULL
   OR (n.customer_id, n.event_timestamp, n.status, n.total_amount)
      IS DISTINCT FROM (o.customer_id, o.event_timestamp, o.status, o.total_amount)
