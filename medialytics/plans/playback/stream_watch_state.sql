-- Each pair's finished plays and latest event.
-- uses: valid_events, completed_plays
SELECT e.user_id, e.item_id, count(p.event_id) OVER (PARTITION BY e.user_id, e.item_id) AS play_count,
       e.event AS last_event, e.ts AS last_seen_at, e.position_ticks
FROM valid_events e LEFT JOIN completed_plays p ON p.event_id = e.event_id
QUALIFY row_number() OVER (PARTITION BY e.user_id, e.item_id ORDER BY e.ts DESC, e.event_id DESC) = 1
