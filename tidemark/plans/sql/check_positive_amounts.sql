-- Event rows whose amount is not a positive finite number.
SELECT order_id, customer_id, event_timestamp, status, total_amount, source_file, ingested_at FROM order_events WHERE NOT coalesce(total_amount > 0 AND isfinite(total_amount), false)
