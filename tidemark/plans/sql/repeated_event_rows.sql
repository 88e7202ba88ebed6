-- Distinct event rows that occur more than once, with their copies.
SELECT order_id, customer_id, event_timestamp, status, total_amount, source_file, ingested_at, count(*) AS copies FROM order_events GROUP BY ALL HAVING count(*) > 1
