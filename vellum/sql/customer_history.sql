-- Every customer version, by customer (NULL first) then start time.
SELECT customer_id, city, is_current, start_date, end_date
FROM customer_versions
ORDER BY customer_id ASC NULLS FIRST, start_date ASC
