-- Each log line once, with its time, kind and last token.
SELECT line_id, log_file, message,
       coalesce(
           CASE WHEN regexp_matches(message, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d') AND message[:4] <> '0000'
                THEN try_strptime(message[:19], '%Y-%m-%d %H:%M:%S') END,
           try_strptime(regexp_extract(log_file, '^conversion_(\d{8})\.log$', 1), '%Y%m%d')
       ) AT TIME ZONE 'UTC' AS logged_at,
       CASE WHEN contains(message, 'DOWNLOAD TRIGGERED') THEN 'triggered'
            WHEN contains(message, 'No download needed') THEN 'rejected'
            WHEN contains(message, 'Watch count for') THEN 'watch_count'
            WHEN contains(message, 'Received playback event') THEN 'received'
            WHEN contains(message, 'processing time') THEN 'timing'
            ELSE 'other' END AS kind,
       regexp_extract(message, '(\S+)\s*$', 1) AS last_token
FROM (SELECT DISTINCT * FROM service_logs)
