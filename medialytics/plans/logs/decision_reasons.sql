-- Triggered downloads per logged reason.
-- uses: decision_log_lines
SELECT split_part(message, 'Reason: ', 2) AS reason, count(*) AS line_count
FROM decision_log_lines WHERE kind = 'triggered' GROUP BY ALL
