-- The dimension as it stood at 2025-06-30 12:00:00.
SELECT customer_id, name, email, city, country, start_date, end_date
FROM customer_versions
WHERE start_date <= TIMESTAMP '2025-06-30 12:00:00'
  AND (end_date IS NULL OR TIMESTAMP '2025-06-30 12:00:00' < end_date)
