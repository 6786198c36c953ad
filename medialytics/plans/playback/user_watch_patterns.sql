-- Each user's stops by weekday, hour, client and play method.
-- uses: valid_events
SELECT user_id, dimension, bucket, count(*) AS plays, count(DISTINCT item_id) AS titles,
       sum(greatest(coalesce(position_ticks, 0), 0))::DOUBLE / 10000000 AS watch_seconds
FROM (
    SELECT *, unnest(['weekday', 'hour', 'client', 'play_method']) AS dimension,
           unnest([isodow(ts AT TIME ZONE 'UTC')::VARCHAR, hour(ts AT TIME ZONE 'UTC')::VARCHAR,
                   client, play_method]) AS bucket
    FROM valid_events WHERE event = 'PlaybackStop'
)
GROUP BY ALL
