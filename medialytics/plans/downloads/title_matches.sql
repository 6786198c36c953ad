-- Every catalog title and library movie with the same folded title and year.
SELECT c.item_id, c.rating, m.movie_id
FROM catalog_titles c
JOIN library_movies m ON m.release_year = c.release_year AND lower(trim(m.title, ' ')) = lower(trim(c.title, ' '))
