-- The first download rule that each finished play meets.
-- uses: play_facts
SELECT event_id, ts, user_id, item_id, watch_count, reason <> 'stream_only' AS download, reason,
       CASE reason WHEN 'classic' THEN 'IMDb ≥8.5 (classic)'
                   WHEN 'rare' THEN 'Rare/special content'
                   WHEN 'family' THEN 'Family/kids content'
                   WHEN 'rewatch' THEN 'Rewatched ' || watch_count || ' times'
                   ELSE 'One-time watch' END AS message
FROM (
    SELECT *, CASE WHEN rating >= 8.5 THEN 'classic' WHEN is_rare THEN 'rare' WHEN is_family THEN 'family'
                   WHEN tracked AND watch_count >= 2 THEN 'rewatch' ELSE 'stream_only' END AS reason
    FROM play_facts
)
