-- Which attributes change between consecutive versions of each customer.
WITH r AS (
    SELECT customer_id, start_date AS changed_at,
           lag(start_date) OVER w IS NOT NULL AS has_prev,
           lag(name) OVER w IS DISTINCT FROM name AS name_changed,
           lag(email) OVER w IS DISTINCT FROM email AS email_changed,
           lag(city) OVER w IS DISTINCT FROM city AS city_changed,
           lag(country) OVER w IS DISTINCT FROM country AS country_changed
    FROM customer_versions
    WHERE customer_id IS NOT NULL
    WINDOW w AS (PARTITION BY customer_id
                 ORDER BY start_date, name NULLS FIRST, email NULLS FIRST, city NULLS FIRST,
                          country NULLS FIRST))
SELECT customer_id, changed_at, name_changed, email_changed, city_changed, country_changed
FROM r
WHERE has_prev AND (name_changed OR email_changed OR city_changed OR country_changed)
