-- Each listed play once, from the most recent lookup that lists it.
SELECT user_id, item_id, play.played_at, play.play_ms, play.percent_watched, lookup_id
FROM (SELECT *, unnest(plays) AS play, generate_subscripts(plays, 1) AS place FROM watch_lookups)
WHERE play.played_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, item_id, play.played_at
                           ORDER BY fetched_at DESC, lookup_id DESC, place) = 1
