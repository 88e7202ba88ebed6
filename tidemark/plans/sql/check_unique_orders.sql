-- Curated order ids with more than one row.
SELECT order_id, count(*) AS row_count FROM curated_orders GROUP BY order_id HAVING count(*) > 1
