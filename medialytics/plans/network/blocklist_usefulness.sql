-- What each list stops, and what only it stops.
-- uses: compile_blocklists, filter_dns_queries, blocklist_hits
WITH hits AS (
    SELECT query_id, list_name, listed, include_subdomains,
           count(DISTINCT list_name) OVER (PARTITION BY query_id) AS lists
    FROM filter_dns_queries JOIN blocklist_hits USING (domain) WHERE verdict = 'blocked'
)
SELECT list_name, entries, count(DISTINCT listed || ' ' || include_subdomains) AS entries_used,
       count(DISTINCT query_id) AS queries_blocked, count(DISTINCT query_id) FILTER (lists = 1) AS queries_only_here
FROM (SELECT list_name, count(*) AS entries FROM compile_blocklists GROUP BY list_name)
LEFT JOIN hits USING (list_name)
GROUP BY list_name, entries
