-- Each link with its target made absolute, one component at a time.
WITH RECURSIVE walk(file_path, kept, ahead) AS (
    SELECT DISTINCT file_path, []::VARCHAR[],
           string_split(CASE WHEN starts_with(link_target, '/') THEN link_target
                             ELSE regexp_replace(file_path, '[^/]*$', '') || link_target END, '/')
    FROM file_listings WHERE kind = 'link'
    UNION ALL
    SELECT file_path,
           CASE WHEN ahead[1] IN ('', '.') THEN kept WHEN ahead[1] = '..' THEN kept[:-2]
                ELSE list_append(kept, ahead[1]) END,
           ahead[2:]
    FROM walk WHERE len(ahead) > 0
)
SELECT file_path, CASE WHEN ahead IS NOT NULL THEN '/' || coalesce(array_to_string(kept, '/'), '') END AS target
FROM walk WHERE coalesce(len(ahead), 0) = 0
