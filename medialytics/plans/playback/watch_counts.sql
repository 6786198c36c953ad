-- Lifetime finished history plays per user and title.
-- uses: sync_watch_history
SELECT user_id, item_id, count(*) AS watch_count,
       min(played_at) AS first_watched_at, max(played_at) AS last_watched_at
FROM sync_watch_history WHERE percent_watched >= 90
GROUP BY ALL
