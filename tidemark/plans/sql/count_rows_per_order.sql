-- Rows per order id of the event log, null ids as one group.
SELECT order_id, count(*) AS row_count FROM order_events GROUP BY order_id
