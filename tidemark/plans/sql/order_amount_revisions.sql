-- Orders whose valid events carry more than one distinct amount.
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
)
, firsts AS (
  SELECT order_id, total_amount
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id
          ORDER BY event_ts ASC, status DESC NULLS LAST, total_amount DESC NULLS LAST,
                   customer_id DESC NULLS LAST, event_timestamp DESC NULLS LAST) AS rn
        FROM valid)
  WHERE rn = 1
),
spread AS (
  SELECT order_id, count(DISTINCT total_amount) AS distinct_amounts, min(total_amount) AS min_amount,
         max(total_amount) AS max_amount
  FROM valid GROUP BY order_id HAVING count(DISTINCT total_amount) > 1
)
SELECT s.order_id, s.distinct_amounts, f.total_amount AS first_amount, w.total_amount AS latest_amount,
       s.min_amount, s.max_amount
FROM spread s JOIN firsts f USING (order_id) JOIN winners w USING (order_id)
