-- The twenty best rated Tamil movies from 2000 to 2025.
SELECT item_id, row_number() OVER (ORDER BY rating DESC NULLS LAST, item_id)::INT AS place,
       title, release_year, rating
FROM catalog_titles
WHERE item_type = 'Movie' AND lower(trim(lang, ' ')) = 'ta' AND release_year BETWEEN 2000 AND 2025
QUALIFY place <= 20
