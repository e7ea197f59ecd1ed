-- Every current dimension row.
SELECT * FROM customer_versions WHERE is_current
