-- The three data-quality checks as one report.
SELECT 'no_null_customer_ids' AS check_name,
       CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS violations,
       count(*) FILTER (WHERE customer_id IS NULL) = 0 AS passed
FROM customer_versions
UNION ALL
SELECT 'no_duplicate_active', CAST(count(*) AS BIGINT), count(*) = 0
FROM (SELECT customer_id FROM customer_versions WHERE is_current
      GROUP BY customer_id HAVING count(*) > 1)
UNION ALL
SELECT 'no_negative_revenue',
       CAST(count(*) FILTER (WHERE total_item_cost < 0) AS BIGINT),
       count(*) FILTER (WHERE total_item_cost < 0) = 0
FROM order_facts
