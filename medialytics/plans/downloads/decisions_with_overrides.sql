-- Decisions under title rules, excluded genres and personal thresholds.
-- uses: play_facts, smart_download_decisions
SELECT event_id, user_id, item_id, reason IN ('title_always', 'classic', 'rare', 'family', 'rewatch') AS download,
       reason, download <> by_default AS changed
FROM (
    SELECT p.event_id, p.user_id, p.item_id, d.download AS by_default,
           CASE WHEN manual_rule = 'always' THEN 'title_always'
                WHEN manual_rule = 'never' THEN 'title_never'
                WHEN list_has_any(genres, excluded_genres) THEN 'genre_excluded'
                WHEN d.reason IN ('classic', 'rare', 'family') THEN d.reason
                WHEN tracked AND p.watch_count >= coalesce(own_threshold, 2) THEN 'rewatch'
                ELSE 'stream_only' END AS reason
    FROM play_facts p JOIN smart_download_decisions d ON d.event_id = p.event_id
)
