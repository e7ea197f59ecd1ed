-- Current customers with no fact line.
SELECT customer_id, name, email, city
FROM customer_versions c
WHERE is_current AND customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM order_facts o WHERE o.customer_id = c.customer_id)
