-- Files and bytes per folder, three levels deep.
WITH folders AS (
    SELECT array_to_string(parts[:depth + 1], '/') AS folder, depth, count(*) AS files,
           coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes
    FROM (SELECT *, string_split(file_path, '/') AS parts, unnest([1, 2, 3]) AS depth
          FROM (SELECT DISTINCT * FROM file_listings WHERE kind = 'file'))
    WHERE depth + 1 < len(parts)
    GROUP BY ALL
)
SELECT * EXCLUDE (unit, tenths),
       CASE WHEN unit = 0 THEN total_bytes || ' B'
            ELSE printf('%.1f %s', tenths / 10, ['kB', 'MB', 'GB', 'TB', 'PB', 'EB'][unit]) END AS readable_size
FROM (
    SELECT *, len([n FOR n IN range(1, 7) IF abs(total_bytes) / 1000 ** n >= 0.99995]) AS unit,
           round(total_bytes / (1000 ** unit / 10)) AS tenths
    FROM folders
)
