SELECT customer_id, name, email, city, country,
       CASE WHEN end_date >= TIMESTAMP '2025-11-01' THEN true ELSE is_current END AS is_current,
       start_date, CASE WHEN end_date >= TIMESTAMP '2025-11-01' THEN NULL ELSE end_date END AS end_date
FROM customer_versions WHERE start_date < TIMESTAMP '2025-11-01'
