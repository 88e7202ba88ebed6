-- The catalog table after merging the event log: the same rows as a full upsert.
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
dim AS (
  SELECT customer_id, customer_name, customer_segment
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
          ORDER BY customer_name DESC NULLS LAST, customer_segment DESC NULLS LAST) AS rn
        FROM customers)
  WHERE rn = 1
)
, contenders AS (
  SELECT order_id, customer_id, customer_name, customer_segment, event_timestamp, status, total_amount, order_date,
         CASE WHEN regexp_matches(event_timestamp, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$')
              THEN timezone('UTC', try_cast(event_timestamp AS TIMESTAMPTZ)) END AS event_ts, 1 AS held
  FROM curated_orders
  UNION ALL
  SELECT v.order_id, v.customer_id, d.customer_name, d.customer_segment, v.event_timestamp, v.status, v.total_amount,
         CAST(substr(v.event_timestamp, 1, 10) AS DATE), v.event_ts, 0
  FROM valid v LEFT JOIN dim d ON d.customer_id = v.customer_id
),
merged AS (
  SELECT order_id, customer_id, customer_name, customer_segment, event_timestamp, status, total_amount, order_date
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY event_ts DESC NULLS LAST, status DESC NULLS LAST, total_amount DESC NULLS LAST, customer_id DESC NULLS LAST, event_timestamp DESC NULLS LAST, held DESC,
                 customer_name DESC NULLS LAST, customer_segment DESC NULLS LAST, order_date DESC NULLS LAST) AS rn
        FROM contenders)
  WHERE rn = 1
)
SELECT * FROM merged
