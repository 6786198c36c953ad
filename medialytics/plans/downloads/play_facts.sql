-- Finished plays with everything that the download rules ask about.
-- uses: rolling_watch_count, rare_content
SELECT p.*, c.item_type, c.rating, c.genres, c.size_bytes, c.manual_rule, r.is_rare,
       list_has_any(c.genres, ['Animation', 'Family']) AS is_family,
       v.tracked, v.watch_threshold AS own_threshold, v.excluded_genres
FROM rolling_watch_count p
LEFT JOIN catalog_titles c ON c.item_id = p.item_id
LEFT JOIN rare_content r ON r.item_id = p.item_id
LEFT JOIN viewers v ON v.user_id = p.user_id
