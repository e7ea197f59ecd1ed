-- Which load takes each staged file, from its whole relative path.
SELECT file_id, path,
       regexp_full_match(path, '.*customers.*\.json.*') AS to_customers,
       regexp_full_match(path, '.*orders.*\.json.*') AS to_orders
FROM stage_files
