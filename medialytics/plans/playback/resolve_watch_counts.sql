-- The history's count, else the media server's, else zero.
-- uses: watch_counts
SELECT l.user_id, l.item_id, w.watch_count AS history_count, l.play_count AS server_count,
       coalesce(w.watch_count, l.play_count, 0) AS watch_count,
       CASE WHEN w.watch_count IS NOT NULL THEN 'history'
            WHEN l.play_count IS NOT NULL THEN 'server' ELSE 'none' END AS source
FROM watch_lookups l LEFT JOIN watch_counts w USING (user_id, item_id)
QUALIFY row_number() OVER (PARTITION BY l.user_id, l.item_id ORDER BY fetched_at DESC, lookup_id DESC) = 1
