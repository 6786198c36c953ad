-- Each attempt with the first safety check that it fails.
-- uses: planned_attempts
SELECT conversion_id, attempted_at, file_path, plan,
       CASE WHEN plan <> 'remux' THEN NULL
            WHEN success IS NOT TRUE THEN 'conversion'
            WHEN output_exists IS NOT TRUE THEN 'output'
            WHEN integrity_ok IS NOT TRUE THEN 'integrity'
            WHEN (input_bytes > 0 AND output_bytes::HUGEINT * 100
                  BETWEEN input_bytes::HUGEINT * 90 AND input_bytes::HUGEINT * 105) IS NOT TRUE THEN 'size'
       END AS failed_check,
       plan = 'remux' AND failed_check IS NULL AS delete_original
FROM planned_attempts
