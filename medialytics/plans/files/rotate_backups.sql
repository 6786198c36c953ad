-- Each series' archives numbered from the newest; all after the seventh expire.
SELECT file_path, parts[4] AS series, modified_at, size_bytes,
       row_number() OVER (PARTITION BY parts[4] ORDER BY modified_at DESC NULLS LAST, file_path)::INT AS age_rank,
       age_rank > 7 AS expired
FROM (SELECT DISTINCT *, string_split(file_path, '/') AS parts FROM file_listings)
WHERE kind = 'file' AND starts_with(file_path, '/data/backups/') AND len(parts) = 5 AND parts[4] <> ''
  AND starts_with(parts[5], parts[4] || '-config-') AND ends_with(parts[5], '.tar.gz')
