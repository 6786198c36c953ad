-- What twelve combinations of settings would store.
-- uses: play_facts, storage_savings
WITH titles AS (
    SELECT watch_threshold, classic_rating, rare_enabled, item_id, size_bytes, count(event_id) AS plays
    FROM (SELECT *, unnest([true, false]) AS rare_enabled
          FROM (SELECT *, unnest([8.5, 9.0])::DOUBLE AS classic_rating
                FROM (SELECT unnest([1, 2, 3]) AS watch_threshold)))
    LEFT JOIN play_facts ON rating >= classic_rating OR (rare_enabled AND is_rare) OR is_family
                         OR (tracked AND watch_count >= watch_threshold)
    GROUP BY ALL
), totals AS (
    SELECT watch_threshold, classic_rating, rare_enabled, sum(plays)::BIGINT AS triggered_plays,
           count(item_id) AS kept_titles, coalesce(sum(size_bytes), 0)::BIGINT AS bytes_kept
    FROM titles GROUP BY ALL
)
SELECT *,
       (SELECT 100 * (bytes_all - totals.bytes_kept)::DOUBLE / nullif(bytes_all, 0) FROM storage_savings) AS saved_pct
FROM totals
