-- The pending movies, in commands that each cover a hundred ids.
-- uses: pending_downloads
SELECT *, 'MoviesSearch' AS command_name,
       'search-' || min(movie_id) OVER (PARTITION BY movie_id - (movie_id % 100 + 100) % 100) AS command_id
FROM pending_downloads
