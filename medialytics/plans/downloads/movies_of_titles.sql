-- The lowest matching movie of each catalog title.
-- uses: title_matches, local_movies
SELECT item_id, movie_id, tags, queue_state, movie_id IN (SELECT movie_id FROM local_movies) AS is_local
FROM (SELECT item_id, min(movie_id) AS movie_id FROM title_matches GROUP BY item_id)
JOIN library_movies USING (movie_id)
