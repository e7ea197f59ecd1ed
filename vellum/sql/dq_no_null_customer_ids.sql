-- Completeness: versions with a NULL customer id.
SELECT CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS violations,
       count(*) FILTER (WHERE customer_id IS NULL) = 0 AS passed
FROM customer_versions
