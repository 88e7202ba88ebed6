-- Orders where the stored curated snapshot disagrees with a fresh full refresh.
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
winners AS (
  SELECT order_id, customer_id, event_timestamp, status, total_amount, event_ts
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY event_ts DESC NULLS LAST, status DESC NULLS LAST, total_amount DESC NULLS LAST, customer_id DESC NULLS LAST, event_timestamp DESC NULLS LAST) AS rn FROM valid)
  WHERE rn = 1
),
dim AS (
  SELECT customer_id, customer_name, customer_segment
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
          ORDER BY customer_name DESC NULLS LAST, customer_segment DESC NULLS LAST) AS rn
        FROM customers)
  WHERE rn = 1
),
curated AS (
  SELECT w.order_id, w.customer_id, d.customer_name, d.customer_segment, w.event_timestamp,
         w.status, w.total_amount, CAST(substr(w.event_timestamp, 1, 10) AS DATE) AS order_date
  FROM winners w LEFT JOIN dim d ON w.customer_id = d.customer_id
)
, snap AS (
  SELECT *, count(*) OVER (PARTITION BY order_id) AS n,
         row_number() OVER (PARTITION BY order_id ORDER BY
           CASE WHEN regexp_matches(event_timestamp, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$')
                THEN timezone('UTC', try_cast(event_timestamp AS TIMESTAMPTZ)) END DESC NULLS LAST,
           status DESC NULLS LAST, total_amount DESC NULLS LAST, customer_id DESC NULLS LAST,
           event_timestamp DESC NULLS LAST) AS rn
  FROM curated_orders
),
best AS (SELECT * FROM snap WHERE rn = 1),
joined AS (
  SELECT coalesce(b.order_id, c.order_id) AS order_id,
         CASE WHEN b.n > 1 THEN 'duplicate_rows'
              WHEN c.order_id IS NULL THEN 'only_in_snapshot'
              WHEN b.order_id IS NULL THEN 'only_in_refresh'
              WHEN b.customer_id IS DISTINCT FROM c.customer_id
                OR b.customer_name IS DISTINCT FROM c.customer_name
                OR b.customer_segment IS DISTINCT FROM c.customer_segment
                OR b.event_timestamp IS DISTINCT FROM c.event_timestamp
                OR b.status IS DISTINCT FROM c.status
                OR b.total_amount IS DISTINCT FROM c.total_amount
                OR b.order_date IS DISTINCT FROM c.order_date THEN 'state_differs' END AS drift,
         coalesce(b.n, 0) AS snapshot_rows, b.status AS snapshot_status, c.status AS refresh_status,
         b.event_timestamp AS snapshot_event_timestamp, c.event_timestamp AS refresh_event_timestamp
  FROM best b FULL OUTER JOIN curated c ON b.order_id = c.order_id
)
SELECT * FROM joined WHERE drift IS NOT NULL
