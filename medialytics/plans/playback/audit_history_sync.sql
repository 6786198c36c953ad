-- Finished webhook plays without a finished history play within a minute.
-- uses: completed_plays, sync_watch_history
SELECT event_id, ts, user_id, item_id,
       CASE WHEN count(played_at) = 0 THEN 'no_history'
            WHEN NOT bool_or(near) THEN 'play_missing' ELSE 'not_completed' END AS problem
FROM (
    SELECT event_id, ts, user_id, item_id, played_at, h.percent_watched,
           abs(epoch_us(played_at) - epoch_us(ts)) <= 60000000 AS near
    FROM completed_plays LEFT JOIN sync_watch_history h USING (user_id, item_id)
)
GROUP BY event_id, ts, user_id, item_id
HAVING count(*) FILTER (near AND percent_watched >= 90) = 0
