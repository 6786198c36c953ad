-- The daily figures of all services, the day's most rewatched title, and the space saved so far.
-- uses: ingest_playback_webhooks, smart_download_decisions, sync_watch_history, ingest_service_logs
WITH facts (day, kind) AS (
    SELECT ts::DATE, if(error IS NULL, 'event', 'bad') FROM ingest_playback_webhooks
    UNION ALL SELECT ts::DATE, if(download, 'triggered', 'rejected') FROM smart_download_decisions
    UNION ALL SELECT played_at::DATE, 'user' FROM sync_watch_history WHERE percent_watched >= 90 GROUP BY 1, user_id
    UNION ALL SELECT logged_at::DATE, 'slow' FROM ingest_service_logs WHERE latency_ms >= 5000
    UNION ALL SELECT attempted_at::DATE, 'failure' FROM conversion_attempts WHERE NOT success
), days AS (
    SELECT day, count(*) FILTER (kind = 'event') AS events, count(*) FILTER (kind = 'bad') AS bad_messages,
           count(*) FILTER (kind = 'triggered') AS triggered, count(*) FILTER (kind = 'rejected') AS rejected,
           count(*) FILTER (kind = 'user') AS active_users, count(*) FILTER (kind = 'slow') AS slow_events,
           count(*) FILTER (kind = 'failure') AS failed_conversions
    FROM facts WHERE day IS NOT NULL GROUP BY day
), favourites AS (
    SELECT ts::DATE AS day, item_id AS top_item_id FROM smart_download_decisions WHERE watch_count >= 2 GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, item_id) = 1
), so_far AS (
    SELECT day, item_id, bool_or(download) AS kept
    FROM days JOIN smart_download_decisions ON ts::DATE <= day GROUP BY 1, 2
), savings AS (
    SELECT day, 100 * coalesce(sum(size_bytes) FILTER (NOT kept), 0)::DOUBLE / nullif(sum(size_bytes), 0) AS saved_pct
    FROM so_far JOIN catalog_titles USING (item_id) GROUP BY day
)
SELECT * FROM days LEFT JOIN favourites USING (day) LEFT JOIN savings USING (day)
