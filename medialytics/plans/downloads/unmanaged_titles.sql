-- Chosen titles without a movie in the library.
-- uses: tracked_choices, title_matches
SELECT item_id, title, item_type, release_year, ts AS chosen_at, reason
FROM tracked_choices LEFT JOIN catalog_titles USING (item_id)
WHERE item_id NOT IN (SELECT item_id FROM title_matches)
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY ts, event_id) = 1
