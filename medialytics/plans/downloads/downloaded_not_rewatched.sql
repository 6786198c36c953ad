-- Downloads without a finished play after their import.
-- uses: local_movies, title_matches, sync_watch_history
SELECT movie_id, title, imported_at, size_bytes, count(played_at) AS earlier_plays
FROM local_movies
LEFT JOIN title_matches t USING (movie_id)
LEFT JOIN sync_watch_history h ON h.item_id = t.item_id AND percent_watched >= 90
WHERE imported_at IS NOT NULL
GROUP BY ALL
HAVING count(*) FILTER (played_at > imported_at) = 0
