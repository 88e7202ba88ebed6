-- Per column of the event log: rows, nulls and exact distinct values.
SELECT column_name, rows, null_count, distinct_values FROM (
  SELECT 'order_id' AS column_name, count(*) AS rows, count(*) - count(order_id) AS null_count, count(DISTINCT order_id) AS distinct_values FROM order_events
  UNION ALL SELECT 'customer_id', count(*), count(*) - count(customer_id), count(DISTINCT customer_id) FROM order_events
  UNION ALL SELECT 'event_timestamp', count(*), count(*) - count(event_timestamp), count(DISTINCT event_timestamp) FROM order_events
  UNION ALL SELECT 'status', count(*), count(*) - count(status), count(DISTINCT status) FROM order_events
  UNION ALL SELECT 'total_amount', count(*), count(*) - count(total_amount), count(DISTINCT total_amount) FROM order_events
  UNION ALL SELECT 'source_file', count(*), count(*) - count(source_file), count(DISTINCT source_file) FROM order_events
  UNION ALL SELECT 'ingested_at', count(*), count(*) - count(ingested_at), count(DISTINCT ingested_at) FROM order_events
)
