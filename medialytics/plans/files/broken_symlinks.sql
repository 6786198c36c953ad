-- Links whose target is gone, and where it may have moved.
-- uses: link_targets, reachable_paths
SELECT file_path, target, moved.path AS proposed_target
FROM link_targets
LEFT JOIN reachable_paths moved
       ON moved.path = regexp_replace(target, '^/data/cloud/(magnets|history|links)/', '/data/cloud/')
WHERE NOT EXISTS (FROM reachable_paths WHERE path = target)
