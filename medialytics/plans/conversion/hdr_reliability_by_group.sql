-- Success rate per release group and HDR type, with subtotals.
SELECT CASE grouping(release_group, hdr_type) WHEN 0 THEN 'detail' WHEN 1 THEN 'group' ELSE 'total' END AS level,
       release_group, hdr_type, count(*) AS files, count(*) FILTER (success) AS succeeded,
       100 * succeeded / files AS success_pct
FROM conversion_attempts WHERE success IS NOT NULL
GROUP BY ROLLUP (release_group, hdr_type) HAVING count(*) > 0
