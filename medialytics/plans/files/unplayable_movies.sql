-- Movies with a file on record but no working video in their folder.
-- uses: resolve_symlink_chains
SELECT movie_id, title, m.folder, count(file_path) AS videos,
       CASE WHEN count(file_path) = 0 THEN 'no_video' ELSE 'broken_link' END AS problem
FROM library_movies m
LEFT JOIN (
    SELECT DISTINCT file_path, kind, regexp_replace(file_path, '/[^/]*$', '') AS folder
    FROM file_listings WHERE regexp_matches(lower(file_path), '/[^/]*\.(mkv|mp4|avi)$')
) v ON v.folder = m.folder
LEFT JOIN resolve_symlink_chains USING (file_path)
WHERE has_file
GROUP BY movie_id, title, m.folder
HAVING count(*) FILTER (kind = 'file' OR status = 'ok') = 0
