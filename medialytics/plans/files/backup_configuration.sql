-- The configuration files to back up.
SELECT relative_path, kind, size_bytes, modified_at, 'backup_20260101_030000' AS backup_name
FROM (
    SELECT DISTINCT *, file_path[len('/srv/stack/') + 1:] AS relative_path, '/' || relative_path || '/' AS framed
    FROM file_listings WHERE starts_with(file_path, '/srv/stack/')
)
WHERE (relative_path IN ('.env', 'README.md') OR relative_path LIKE 'services/%' OR relative_path LIKE 'scripts/%')
  AND framed NOT LIKE '%/backups/%'
  AND framed NOT LIKE '%/.git/%'
  AND framed NOT LIKE '%/services/_%/data/%'
  AND framed NOT LIKE '%/services/_%/downloads/%'
  AND framed NOT LIKE '%/services/_%/config/cache/%'
  AND framed NOT LIKE '%/services/_%/config/logs/%'
