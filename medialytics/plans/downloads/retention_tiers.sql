-- The tier of each finished play under the stricter policy.
-- uses: play_facts, movies_of_titles
SELECT event_id, user_id, item_id, watch_count,
       CASE WHEN tracked IS NOT TRUE OR item_type IS DISTINCT FROM 'Movie' THEN 3
            WHEN rating >= 8.5 OR is_rare OR is_family OR list_contains(tags, 'favorite') THEN 1
            WHEN watch_count >= 2 AND rating >= 7.0 THEN 2
            ELSE 3 END AS tier
FROM play_facts LEFT JOIN movies_of_titles USING (item_id)
