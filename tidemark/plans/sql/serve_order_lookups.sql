-- Curated rows of the audited orders, of two customers and of one status.
SELECT 'order' AS lookup, * FROM curated_orders WHERE order_id IN (SELECT order_id FROM status_audits)
UNION ALL SELECT 'customer', * FROM curated_orders WHERE customer_id IN ('c-000000012', 'c-000000031')
UNION ALL SELECT 'status', * FROM curated_orders WHERE status = 'CANCELLED'
