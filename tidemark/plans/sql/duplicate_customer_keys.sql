-- Customer ids with more than one row and their distinct versions.
SELECT customer_id, count(*) AS row_count,
       count(DISTINCT (customer_name, customer_segment)) AS versions
FROM customers GROUP BY customer_id HAVING count(*) > 1
