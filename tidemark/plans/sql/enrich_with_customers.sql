-- Every curated row with name and segment from the current dimension.
WITH dim AS (
  SELECT customer_id, customer_name, customer_segment
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
          ORDER BY customer_name DESC NULLS LAST, customer_segment DESC NULLS LAST) AS rn
        FROM customers)
  WHERE rn = 1
)
SELECT c.order_id, c.customer_id, d.customer_name, d.customer_segment, c.event_timestamp,
       c.status, c.total_amount, c.order_date
FROM curated_orders c LEFT JOIN dim d ON d.customer_id = c.customer_id
