-- The last position of each user and title, where it is unfinished.
-- uses: valid_events
SELECT user_id, item_id, event_id, ts, position_ticks,
       100 * position_ticks::DOUBLE / runtime_ticks AS percent_watched
FROM valid_events
WHERE position_ticks >= 0
QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, event_id DESC) = 1
    AND position_ticks > 0 AND position_ticks::HUGEINT * 100 < runtime_ticks::HUGEINT * 90
