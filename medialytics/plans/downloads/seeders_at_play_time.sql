-- The latest seeder check at or before each finished play.
-- uses: completed_plays
SELECT event_id, ts, p.item_id, checked_at, seeders, coalesce(seeders < 10, false) AS few_seeders
FROM completed_plays p
LEFT JOIN (SELECT item_id, unnest(seeder_checks, recursive := true) FROM catalog_titles) c
       ON c.item_id = p.item_id AND checked_at <= ts AND seeders IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY checked_at DESC, seeders DESC) = 1
