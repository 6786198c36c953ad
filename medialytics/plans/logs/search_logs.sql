-- The last matches of three searches since November 2025.
-- uses: typed_log_lines
SELECT search_name,
       row_number() OVER (PARTITION BY search_name ORDER BY logged_at DESC, line_id DESC)::INT AS place,
       line_id, logged_at, log_file, message
FROM (
    SELECT 'decisions' AS search_name, 50 AS tail, * FROM typed_log_lines WHERE kind IN ('triggered', 'rejected')
    UNION ALL SELECT 'received', 20, * FROM typed_log_lines WHERE contains(message, 'Received playback event')
    UNION ALL SELECT 'webhook', 50, * FROM typed_log_lines WHERE contains(lower(message), 'webhook')
)
WHERE logged_at >= TIMESTAMPTZ '2025-11-01 00:00:00+00'
QUALIFY place <= tail
