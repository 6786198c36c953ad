-- The state of every MKV file on local disk.
-- uses: convert_on_import
SELECT file_path, size_bytes, has_mp4,
       CASE WHEN plan IS NULL THEN 'unseen' WHEN plan <> 'remux' THEN 'skipped'
            WHEN delete_original AND has_mp4 THEN 'leftover' ELSE 'retry' END AS status,
       coalesce(attempts, 0) AS attempts
FROM (
    SELECT DISTINCT file_path, size_bytes,
           file_path[:-5] || '.mp4' IN (SELECT file_path FROM file_listings WHERE kind = 'file') AS has_mp4
    FROM file_listings
    WHERE kind = 'file' AND starts_with(file_path, '/data/media/') AND ends_with(lower(file_path), '.mkv')
)
LEFT JOIN convert_on_import USING (file_path)
