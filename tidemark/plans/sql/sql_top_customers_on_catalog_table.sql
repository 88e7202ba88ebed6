-- Top five customers by shipped revenue over the curated rows as stored.
SELECT customer_id, CAST(SUM(round(CAST(total_amount AS DECIMAL(18,3)), 2)) AS DOUBLE) AS shipped_revenue
FROM curated_orders WHERE status = 'SHIPPED'
GROUP BY customer_id
ORDER BY shipped_revenue DESC, customer_id ASC NULLS LAST
LIMIT 5
