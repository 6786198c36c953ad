-- Movies with no file and no download under way.
SELECT movie_id, title, release_year, queue_state
FROM library_movies
WHERE has_file IS NOT TRUE AND coalesce(queue_state, '') NOT IN ('queued', 'started')
