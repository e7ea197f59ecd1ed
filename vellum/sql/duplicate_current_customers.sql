-- Customer ids (NULL as one) with several current rows, and their distinct names.
SELECT customer_id, CAST(count(*) AS BIGINT) AS current_rows,
       CAST(count(DISTINCT name) AS BIGINT) AS names
FROM customer_versions
WHERE is_current
GROUP BY customer_id
HAVING count(*) > 1
