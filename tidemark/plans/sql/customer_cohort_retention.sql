-- Customers by month of first shipped order, and their share and revenue in later months.
WITH ev AS (
  SELECT *,
         CASE WHEN regexp_matches(event_timestamp, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$')
              THEN timezone('UTC', try_cast(event_timestamp AS TIMESTAMPTZ)) END AS event_ts
  FROM order_events
),
winners AS (
  SELECT *, CAST(substr(event_timestamp, 1, 7) || '-01' AS DATE) AS month FROM ev
  WHERE order_id IS NOT NULL AND event_ts IS NOT NULL AND total_amount > 0 AND isfinite(total_amount)
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_ts DESC NULLS LAST, status DESC NULLS LAST, total_amount DESC NULLS LAST, customer_id DESC NULLS LAST, event_timestamp DESC NULLS LAST) = 1
),
bought AS (SELECT * FROM winners WHERE status = 'SHIPPED' AND customer_id IS NOT NULL),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM bought GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS members FROM cohorts GROUP BY cohort_month)
SELECT c.cohort_month,
       CAST(date_diff('month', c.cohort_month, b.month) AS INT) AS months_later,
       count(DISTINCT b.customer_id) AS customers,
       count(DISTINCT b.customer_id) / max(s.members) AS retained_share,
       CAST(sum(CAST(b.total_amount AS DECIMAL(38, 2))) AS DOUBLE) AS shipped_revenue
FROM bought b JOIN cohorts c USING (customer_id) JOIN sizes s USING (cohort_month)
GROUP BY 1, 2
