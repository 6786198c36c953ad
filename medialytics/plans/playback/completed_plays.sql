-- Stops at 90% of the runtime or beyond.
-- uses: valid_events
SELECT event_id, ts, user_id, item_id, 100 * position_ticks::DOUBLE / runtime_ticks AS percent_watched
FROM valid_events
WHERE event = 'PlaybackStop' AND runtime_ticks > 0
  AND position_ticks::HUGEINT * 100 >= runtime_ticks::HUGEINT * 90
