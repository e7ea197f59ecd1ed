WITH states AS (
    SELECT * FROM customer_versions WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, start_date
                               ORDER BY email DESC NULLS LAST, city DESC NULLS LAST,
                                        name DESC NULLS LAST, country DESC NULLS LAST) = 1),
marked AS (
    SELECT *, lag(start_date) OVER w IS NULL OR lag(city) OVER w IS DISTINCT FROM city
              OR lag(email) OVER w IS DISTINCT FROM email AS opens,
           lead(start_date) OVER w IS NULL OR lead(city) OVER w IS DISTINCT FROM city
              OR lead(email) OVER w IS DISTINCT FROM email AS closes
    FROM states WINDOW w AS (PARTITION BY customer_id ORDER BY start_date)),
firsts AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY start_date) AS n FROM marked WHERE opens),
lasts AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY start_date) AS n FROM marked WHERE closes)
SELECT f.customer_id, l.name, l.email, l.city, l.country, following.start_date IS NULL AS is_current,
       f.start_date, following.start_date AS end_date
FROM firsts f JOIN lasts l USING (customer_id, n)
LEFT JOIN firsts following ON following.customer_id = f.customer_id AND following.n = f.n + 1
