-- Finished plays with catalog facts, the managed movie and the tracked flag.
-- uses: completed_plays, movies_of_titles
SELECT p.event_id, p.user_id, p.item_id, c.title, c.item_type, c.release_year, c.rating,
       coalesce(v.tracked, false) AS tracked, m.movie_id, coalesce(m.is_local, false) AS is_local
FROM completed_plays p
LEFT JOIN catalog_titles c ON c.item_id = p.item_id
LEFT JOIN viewers v ON v.user_id = p.user_id
LEFT JOIN movies_of_titles m ON m.item_id = p.item_id
