-- The first event per user, title, type and minute.
-- uses: valid_events
SELECT user_id, item_id, event, date_trunc('minute', ts) AS period_start,
       first(event_id ORDER BY ts, event_id) AS event_id, min(ts) AS ts, count(*) - 1 AS suppressed
FROM valid_events GROUP BY 1, 2, 3, 4
