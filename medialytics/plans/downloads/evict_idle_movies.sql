-- Local movies idle for over 180 days at the start of 2026, unless rated 8.5 or more.
-- uses: local_movies, title_matches, watch_counts
SELECT movie_id, folder, idle_since, (idle_micros // 86400000000)::INT AS idle_days, size_bytes
FROM (
    SELECT movie_id, folder, size_bytes, greatest(imported_at, max(last_watched_at)) AS idle_since,
           epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(idle_since) AS idle_micros
    FROM local_movies LEFT JOIN title_matches USING (movie_id) LEFT JOIN watch_counts USING (item_id)
    GROUP BY movie_id, folder, size_bytes, imported_at
    HAVING count(*) FILTER (rating >= 8.5) = 0
)
WHERE idle_micros > 180 * 86400000000
