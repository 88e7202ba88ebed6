-- Shipped revenue per month at its close and now, from the state of every order at every close.
WITH ev AS (
  SELECT *,
         CASE WHEN regexp_matches(event_timestamp, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$')
              THEN timezone('UTC', try_cast(event_timestamp AS TIMESTAMPTZ)) END AS event_ts
  FROM order_events
),
valid AS (
  SELECT *, date_trunc('month', CAST(substr(event_timestamp, 1, 10) AS DATE))::DATE AS month FROM ev
  WHERE order_id IS NOT NULL AND event_ts IS NOT NULL AND total_amount > 0 AND isfinite(total_amount)
),
moments AS (
  SELECT DISTINCT month, timezone('UTC', (month + INTERVAL 1 MONTH)::TIMESTAMP) AS moment, 'then' AS side FROM valid
  UNION ALL SELECT NULL, TIMESTAMPTZ '9999-01-01 00:00:00+00', 'now'
),
states AS (
  SELECT m.month AS closed, m.side, v.order_id, v.month, v.status, CAST(v.total_amount AS DECIMAL(38, 2)) AS amount
  FROM moments m JOIN valid v ON v.ingested_at < m.moment
  QUALIFY row_number() OVER (PARTITION BY m.side, m.month, v.order_id ORDER BY v.event_ts DESC NULLS LAST, v.status DESC NULLS LAST,
    v.total_amount DESC NULLS LAST, v.customer_id DESC NULLS LAST, v.event_timestamp DESC NULLS LAST) = 1
),
counted AS (
  SELECT month, order_id, max(amount) FILTER (side = 'then') AS reported, max(amount) FILTER (side = 'now') AS present
  FROM states WHERE status = 'SHIPPED' AND (side = 'now' OR closed = month)
  GROUP BY ALL
)
SELECT month,
       coalesce(sum(reported), 0)::DOUBLE AS reported_revenue,
       coalesce(sum(present), 0)::DOUBLE AS current_revenue,
       coalesce(sum(present) FILTER (reported IS NULL), 0)::DOUBLE AS added_revenue,
       coalesce(sum(reported) FILTER (present IS NULL), 0)::DOUBLE AS removed_revenue,
       coalesce(sum(present - reported), 0)::DOUBLE AS revised_revenue
FROM counted GROUP BY month
