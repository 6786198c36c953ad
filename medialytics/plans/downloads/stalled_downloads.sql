-- Why titles with a logged trigger are not on local disk.
-- uses: decision_log_lines, movies_of_titles
SELECT item_id, movie_id, count(*) AS triggers, max(logged_at) AS last_triggered_at,
       CASE WHEN movie_id IS NULL THEN 'not_in_library'
            WHEN queue_state IN ('queued', 'started') THEN 'in_queue'
            WHEN queue_state = 'failed' THEN 'failed' ELSE 'not_queued' END AS cause
FROM (SELECT logged_at, regexp_extract(message, '(?s).* item=([^ ]*)', 1) AS item_id
      FROM decision_log_lines WHERE kind = 'triggered')
LEFT JOIN movies_of_titles USING (item_id)
WHERE item_id <> '' AND is_local IS NOT TRUE
GROUP BY item_id, movie_id, queue_state
