-- One row per customer id: its greatest (name, segment).
WITH dim AS (
  SELECT customer_id, customer_name, customer_segment
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
          ORDER BY customer_name DESC NULLS LAST, customer_segment DESC NULLS LAST) AS rn
        FROM customers)
  WHERE rn = 1
)
SELECT * FROM dim
