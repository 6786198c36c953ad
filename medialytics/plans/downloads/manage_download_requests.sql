-- The request that each movie's download history allows, under overrides and tuned thresholds.
-- uses: play_facts, decisions_with_overrides, tune_watch_thresholds, movies_of_titles
WITH chosen AS (
    SELECT p.event_id, p.ts, p.user_id, p.item_id, if(d.reason = 'stream_only', 'rewatch', d.reason) AS reason
    FROM play_facts p JOIN decisions_with_overrides d USING (event_id)
    JOIN tune_watch_thresholds t ON t.user_id = p.user_id
    WHERE if(d.reason IN ('rewatch', 'stream_only'), p.watch_count >= t.new_threshold, d.download)
), past AS (
    SELECT movie_id, state, ended_at, removed_at, count(*) OVER (PARTITION BY movie_id) AS requests
    FROM download_history
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY requested_at DESC, request_id DESC) = 1
), wanted AS (
    SELECT movie_id, event_id, ts AS requested_at, user_id, reason,
           CASE WHEN requests IS NULL THEN 'first'
                WHEN state = 'failed' AND ts > ended_at THEN 'retry'
                WHEN state = 'completed' AND ts > removed_at THEN 'evicted' END AS cause,
           coalesce(requests, 0) + 1 AS attempt
    FROM chosen JOIN movies_of_titles USING (item_id) LEFT JOIN past USING (movie_id)
    WHERE NOT is_local AND coalesce(queue_state, '') NOT IN ('queued', 'started') AND cause IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY ts, event_id) = 1
)
SELECT *, first_value(concat_ws('-', 'search', movie_id, nullif(attempt, 1)))
              OVER (PARTITION BY floor(movie_id / 100) ORDER BY movie_id) AS command_id
FROM wanted
