-- The decisions, each tracked user's positive one with its movie if that was requested.
-- uses: smart_download_decisions, tracked_choices, movies_of_titles, issue_download_commands
SELECT d.* EXCLUDE (message), requested.movie_id AS requested_movie_id
FROM smart_download_decisions d
LEFT JOIN (
    SELECT event_id, movie_id FROM tracked_choices JOIN movies_of_titles USING (item_id)
    WHERE movie_id IN (SELECT movie_id FROM issue_download_commands)
) requested ON requested.event_id = d.event_id
