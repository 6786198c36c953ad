-- Ten-minute windows, every five minutes, with at least five starts.
-- uses: valid_events
SELECT user_id, item_id, window_start, window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS starts
FROM (
    SELECT user_id, item_id, time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(unnest([0, 5])) AS window_start
    FROM valid_events WHERE event = 'PlaybackStart'
)
GROUP BY ALL HAVING count(*) >= 5
