-- The plan from each file's first notice.
-- uses: planned_attempts
SELECT file_path, conversion_id, attempted_at, input_bytes, plan
FROM planned_attempts
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY conversion_id) = 1
