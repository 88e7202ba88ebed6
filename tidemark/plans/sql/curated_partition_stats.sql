-- Rows, distinct orders and customers, and amount per date partition of the curated table.
SELECT order_date, count(*) AS rows, count(DISTINCT order_id) AS distinct_orders,
       count(DISTINCT customer_id) AS distinct_customers,
       CAST(SUM(round(CAST(total_amount AS DECIMAL(18,3)), 2)) AS DOUBLE) AS total_amount
FROM curated_orders
GROUP BY order_date
