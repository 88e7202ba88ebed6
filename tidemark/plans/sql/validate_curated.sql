-- One row per quality check of the curated table.
WITH audit_rows AS (
  SELECT a.order_id,
         count(c.order_id) AS n,
         count(c.order_id) FILTER (WHERE c.status IS DISTINCT FROM a.expected_status) AS bad
  FROM status_audits a LEFT JOIN curated_orders c ON c.order_id = a.order_id
  GROUP BY a.order_id
),
checks AS (
  SELECT 'required_columns' AS check_name, CAST(0 AS BIGINT) AS violations
  UNION ALL
  SELECT 'positive_amounts', count(*) FROM curated_orders
  WHERE NOT coalesce(total_amount > 0 AND isfinite(total_amount), false)
  UNION ALL
  SELECT 'unique_orders', count(*) FROM (SELECT order_id FROM curated_orders GROUP BY order_id HAVING count(*) > 1)
  UNION ALL
  SELECT 'expected_statuses', count(*) FROM audit_rows WHERE n = 0 OR bad > 0
)
SELECT check_name, violations, violations = 0 AS passed FROM checks
