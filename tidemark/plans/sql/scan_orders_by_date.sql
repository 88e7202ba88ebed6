-- Curated rows of February 2024, five columns.
SELECT order_id, customer_id, status, total_amount, order_date FROM curated_orders
WHERE order_date BETWEEN DATE '2024-02-01' AND DATE '2024-02-29'
