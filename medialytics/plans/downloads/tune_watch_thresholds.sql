-- Each tracked user's threshold, moved one step by how the downloads they prompted were used.
-- uses: local_movies, title_matches, rare_content, sync_watch_history
WITH governed AS (
    SELECT c.item_id, m.movie_id, m.imported_at, m.size_bytes
    FROM catalog_titles c JOIN rare_content USING (item_id) JOIN title_matches USING (item_id)
    JOIN local_movies m USING (movie_id)
    WHERE m.imported_at IS NOT NULL
      AND (c.rating >= 8.5 OR is_rare OR list_has_any(genres, ['Animation', 'Family'])) IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY c.item_id ORDER BY m.movie_id) = 1
), counted AS (
    SELECT user_id, item_id, played_at,
           count(*) OVER (PARTITION BY user_id, item_id ORDER BY epoch_us(played_at)
                          RANGE 90 * 86400000000 PRECEDING) AS watch_count
    FROM sync_watch_history WHERE percent_watched >= 90 AND played_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00'
), prompted AS (
    SELECT user_id, movie_id, size_bytes, max(played_at) > imported_at AS used
    FROM governed JOIN counted USING (item_id) JOIN viewers USING (user_id)
    WHERE imported_at <= TIMESTAMPTZ '2025-12-02 00:00:00+00'
    GROUP BY user_id, movie_id, size_bytes, imported_at
    HAVING bool_or(played_at <= imported_at AND watch_count >= coalesce(watch_threshold, 2))
), evidence AS (
    SELECT user_id, coalesce(watch_threshold, 2) AS current_threshold, count(movie_id) AS downloads,
           count(*) FILTER (used) AS used_downloads,
           coalesce(sum(size_bytes) FILTER (NOT used), 0)::BIGINT AS unused_bytes,
           (used_downloads + 1) / (downloads + 2) AS use_rate
    FROM viewers LEFT JOIN prompted USING (user_id)
    WHERE tracked GROUP BY user_id, watch_threshold
)
SELECT *, current_threshold + CASE WHEN use_rate < 0.3 AND current_threshold < 5 THEN 1
                                   WHEN use_rate > 0.7 AND current_threshold > 1 THEN -1 ELSE 0 END AS new_threshold,
       CASE sign(new_threshold - current_threshold) WHEN 1 THEN 'raise' WHEN -1 THEN 'lower' ELSE 'keep' END AS action
FROM evidence
