-- Id and status of curated rows whose id is audited.
SELECT order_id, status FROM curated_orders WHERE order_id IN (SELECT order_id FROM status_audits)
