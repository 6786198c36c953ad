-- What the mount shows; the magnets folder wins over the history folder.
SELECT '/data/cloud/' || rest AS mount_path, upstream, size_bytes, modified_at,
       count(*) OVER (PARTITION BY rest)::INT AS copies
FROM (
    SELECT *, unnest(regexp_extract(file_path, '(?s)^/remote/(magnets|history)/(.*)', ['upstream', 'rest']))
    FROM (SELECT DISTINCT * FROM file_listings)
)
WHERE upstream <> ''
QUALIFY row_number() OVER (PARTITION BY rest ORDER BY upstream <> 'magnets') = 1
