-- Triggered and declined downloads per UTC hour.
-- uses: decision_log_lines
SELECT time_bucket(INTERVAL 1 HOUR, logged_at) AS hour_start, count(*) FILTER (kind = 'triggered') AS triggered,
       count(*) FILTER (kind = 'rejected') AS rejected, triggered / count(*) AS trigger_share
FROM decision_log_lines WHERE kind IN ('triggered', 'rejected') AND logged_at IS NOT NULL GROUP BY 1
