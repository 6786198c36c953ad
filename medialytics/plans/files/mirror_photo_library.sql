-- The upload tree against its mirror, by size and whole seconds.
WITH ours AS (
    SELECT DISTINCT file_path[len('/data/photos/upload/') + 1:] AS path, size_bytes, modified_at
    FROM file_listings WHERE starts_with(file_path, '/data/photos/upload/')
), theirs AS (
    SELECT DISTINCT file_path[len('/backup/photos/') + 1:] AS path, size_bytes, modified_at
    FROM file_listings WHERE starts_with(file_path, '/backup/photos/')
)
SELECT coalesce(o.path, t.path) AS relative_path,
       CASE WHEN t.path IS NULL THEN 'new' WHEN o.path IS NULL THEN 'backup_only'
            WHEN o.size_bytes IS NOT DISTINCT FROM t.size_bytes
             AND date_trunc('second', o.modified_at) IS NOT DISTINCT FROM date_trunc('second', t.modified_at)
            THEN 'same' ELSE 'changed' END AS status,
       CASE WHEN status IN ('new', 'changed') THEN o.size_bytes ELSE 0 END AS bytes_to_copy,
       regexp_matches(relative_path, '^(thumbs|encoded-video)/') AS regenerable
FROM ours o FULL JOIN theirs t ON t.path = o.path
