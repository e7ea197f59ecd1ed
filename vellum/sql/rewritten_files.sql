-- Staged files whose path was loaded before, but never in this size and time.
SELECT f.file_id, f.path, CAST(count(*) AS BIGINT) AS loads, max(h.loaded_at) AS last_loaded_at
FROM stage_files f
JOIN load_history h ON h.path = f.path
WHERE NOT EXISTS (SELECT 1 FROM load_history x
                  WHERE x.path = f.path AND x.size_bytes = f.size_bytes
                    AND x.modified_at = f.modified_at)
GROUP BY f.file_id, f.path
