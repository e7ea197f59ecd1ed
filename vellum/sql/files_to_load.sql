-- Routed staged files whose path, size and modification time were never loaded.
SELECT file_id, path, size_bytes, modified_at, to_customers, to_orders
FROM (SELECT *, regexp_full_match(path, '.*customers.*\.json.*') AS to_customers,
             regexp_full_match(path, '.*orders.*\.json.*') AS to_orders
      FROM stage_files) f
WHERE (to_customers OR to_orders)
  AND NOT EXISTS (SELECT 1 FROM load_history h
                  WHERE h.path = f.path AND h.size_bytes = f.size_bytes
                    AND h.modified_at = f.modified_at)
