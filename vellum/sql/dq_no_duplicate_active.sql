-- Uniqueness: customer ids (NULL as one) with more than one current row.
SELECT CAST(count(*) AS BIGINT) AS violations, count(*) = 0 AS passed
FROM (SELECT customer_id FROM customer_versions WHERE is_current
      GROUP BY customer_id HAVING count(*) > 1)
