-- Each file judged by its latest attempt.
-- uses: verify_conversions
SELECT file_path, conversion_id, count(*) OVER (PARTITION BY file_path) AS attempts,
       plan, failed_check, delete_original
FROM verify_conversions
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY attempted_at DESC NULLS LAST, conversion_id DESC) = 1
