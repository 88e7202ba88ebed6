-- Required curated columns missing from the stored table.
SELECT name AS missing_column
FROM (VALUES ('order_id'), ('customer_id'), ('customer_name'), ('customer_segment'),
             ('event_timestamp'), ('status'), ('total_amount'), ('order_date')) AS req(name)
WHERE name NOT IN (SELECT column_name FROM (DESCRIBE curated_orders))
