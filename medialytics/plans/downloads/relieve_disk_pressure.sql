-- The local movies in the order in which they go until 30% of all bytes with a file are left.
-- uses: local_movies, title_matches, rare_content, sync_watch_history
WITH movies AS (
    SELECT movie_id, greatest(coalesce(size_bytes, 0), 0) AS size_bytes,
           (SELECT count(*) FROM title_matches t JOIN sync_watch_history USING (item_id)
            WHERE t.movie_id = m.movie_id AND percent_watched >= 90
              AND (played_at <= imported_at) IS NOT TRUE) AS plays,
           list_contains(tags, 'favorite') IS TRUE OR movie_id IN (
               SELECT movie_id FROM title_matches JOIN rare_content USING (item_id) WHERE rating >= 8.5 OR is_rare
           ) AS protected
    FROM local_movies m
), in_line AS (
    SELECT *, row_number() OVER line AS place, sum(size_bytes) OVER () - sum(size_bytes) OVER line AS bytes_left,
           (SELECT sum(greatest(coalesce(size_bytes, 0), 0)) * 30 // 100 FROM library_movies WHERE has_file) AS budget
    FROM movies WINDOW line AS (PARTITION BY protected ORDER BY plays, size_bytes DESC, movie_id)
)
SELECT movie_id, size_bytes, plays,
       if(protected, 'protected', if(bytes_left + size_bytes > budget, 'evict', 'keep')) AS action,
       if(protected, NULL, place) AS place, if(action = 'evict', bytes_left, NULL)::BIGINT AS bytes_after
FROM in_line
