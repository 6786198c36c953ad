-- Lines per logged watch count.
-- uses: decision_log_lines
SELECT last_token AS logged_count, count(*) AS line_count
FROM decision_log_lines WHERE contains(message, 'Watch count for') GROUP BY ALL
