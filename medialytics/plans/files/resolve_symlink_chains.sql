-- Every link followed step by step to the end of its chain.
-- uses: link_targets, reachable_paths
WITH RECURSIVE chain(file_path, target, passed) AS (
    SELECT file_path, target, [file_path] FROM link_targets
    UNION ALL
    SELECT c.file_path, n.target, list_append(c.passed, n.file_path)
    FROM chain c JOIN link_targets n ON n.file_path = c.target AND NOT list_contains(c.passed, n.file_path)
)
SELECT file_path,
       CASE WHEN list_contains(passed, target) THEN 'loop' WHEN path IS NOT NULL THEN 'ok' ELSE 'broken' END AS status,
       CASE WHEN status <> 'loop' THEN target END AS final_path,
       CASE WHEN status <> 'loop' THEN len(passed)::INT END AS hops
FROM chain LEFT JOIN reachable_paths ON path = target
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY len(passed) DESC) = 1
