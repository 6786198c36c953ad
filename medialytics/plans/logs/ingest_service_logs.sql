-- Each log line once, with the values that its kind carries.
-- uses: typed_log_lines
SELECT line_id, log_file, logged_at, kind,
       CASE WHEN kind IN ('triggered', 'rejected') THEN split_part(message, 'Reason: ', 2) END AS reason,
       CASE WHEN kind = 'watch_count' AND regexp_full_match(last_token, '\d+')
            THEN TRY_CAST(last_token AS BIGINT) END AS watch_count,
       CASE WHEN kind = 'timing'
            THEN TRY_CAST(regexp_extract(message, 'processing time: (\d+) ms', 1) AS BIGINT) END AS latency_ms
FROM typed_log_lines
