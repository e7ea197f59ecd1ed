-- File versions the load log shows loaded more than once.
SELECT path, size_bytes, modified_at, CAST(count(*) AS BIGINT) AS loads,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM load_history
GROUP BY path, size_bytes, modified_at
HAVING count(*) > 1
