-- The earliest choice of each movie that is neither local nor queued.
-- uses: tracked_choices, movies_of_titles
SELECT movie_id, event_id, ts AS requested_at, reason
FROM tracked_choices JOIN movies_of_titles USING (item_id)
WHERE NOT is_local AND coalesce(queue_state, '') NOT IN ('queued', 'started')
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY ts, event_id) = 1
