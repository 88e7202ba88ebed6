-- Curated rows whose status is exactly SHIPPED.
SELECT order_id, customer_id, customer_name, customer_segment, event_timestamp, status, total_amount, order_date FROM curated_orders WHERE status = 'SHIPPED'
