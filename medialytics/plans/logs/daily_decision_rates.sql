-- Triggered and declined downloads per UTC day.
-- uses: decision_log_lines
SELECT (logged_at AT TIME ZONE 'UTC')::DATE AS day, count(*) FILTER (kind = 'triggered') AS triggered,
       count(*) FILTER (kind = 'rejected') AS rejected, triggered / count(*) AS trigger_share
FROM decision_log_lines WHERE kind IN ('triggered', 'rejected') AND logged_at IS NOT NULL GROUP BY 1
