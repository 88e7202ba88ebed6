-- Every curated row, as stored.
SELECT order_id, customer_id, customer_name, customer_segment, event_timestamp, status, total_amount, order_date FROM curated_orders
