-- Stored summary rows whose customer two or more recomputed rows match.
WITH src AS (
    SELECT c.customer_id, c.name
    FROM order_facts o
    JOIN customer_versions c ON o.customer_id = c.customer_id AND c.is_current
    GROUP BY c.customer_id, c.name),
per_customer AS (
    SELECT customer_id, CAST(count(*) AS BIGINT) AS source_rows,
           CAST(count(DISTINCT name) AS BIGINT) AS source_names
    FROM src GROUP BY customer_id HAVING count(*) > 1)
SELECT p.customer_id, p.name, s.source_rows, s.source_names
FROM customer_summary_prior p JOIN per_customer s ON s.customer_id = p.customer_id
