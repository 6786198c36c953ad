-- The 25 titles with the most plays beyond each user's first.
-- uses: watch_counts
SELECT item_id, row_number() OVER (ORDER BY rewatches DESC, item_id)::INT AS place, title, rewatches, rewatchers
FROM (SELECT item_id, sum(watch_count - 1)::BIGINT AS rewatches, count(*) FILTER (watch_count >= 2) AS rewatchers
      FROM watch_counts GROUP BY item_id)
LEFT JOIN catalog_titles USING (item_id)
WHERE rewatches > 0
QUALIFY place <= 25
