-- Finished plays of the same user and title in the trailing 90 days.
-- uses: completed_plays
SELECT event_id, ts, user_id, item_id,
       count(*) OVER (PARTITION BY user_id, item_id ORDER BY epoch_us(ts)
                      RANGE BETWEEN 90 * 86400000000 PRECEDING AND CURRENT ROW) AS watch_count
FROM completed_plays
