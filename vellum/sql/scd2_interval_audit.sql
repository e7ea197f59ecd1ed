-- Customers whose version history has wrong current counts, overlaps, gaps or
-- flags contradicting end dates.
WITH r AS (
    SELECT customer_id, is_current, start_date, end_date,
           lag(end_date) OVER w AS prev_end,
           lag(start_date) OVER w IS NOT NULL AS has_prev
    FROM customer_versions
    WHERE customer_id IS NOT NULL
    WINDOW w AS (PARTITION BY customer_id ORDER BY start_date, end_date NULLS LAST)),
a AS (
    SELECT customer_id, CAST(count(*) AS BIGINT) AS versions,
           CAST(count(*) FILTER (WHERE is_current) AS BIGINT) AS current_rows,
           CAST(count(*) FILTER (WHERE has_prev AND (prev_end IS NULL OR start_date < prev_end))
                AS BIGINT) AS "overlaps",
           CAST(count(*) FILTER (WHERE has_prev AND prev_end IS NOT NULL AND start_date > prev_end)
                AS BIGINT) AS gaps,
           CAST(count(*) FILTER (WHERE (is_current IS TRUE AND end_date IS NOT NULL)
                                    OR (is_current IS NOT TRUE AND end_date IS NULL))
                AS BIGINT) AS inconsistent
    FROM r GROUP BY customer_id)
SELECT * FROM a
WHERE current_rows <> 1 OR "overlaps" > 0 OR gaps > 0 OR inconsistent > 0
