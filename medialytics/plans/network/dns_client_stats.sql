-- Queries, blocked share and distinct domains per client and day.
-- uses: filter_dns_queries
SELECT client_ip, (ts AT TIME ZONE 'UTC')::DATE AS day, count(*) AS queries,
       count(*) FILTER (verdict = 'blocked') AS blocked, blocked / queries AS blocked_share,
       count(DISTINCT nullif(domain, '')) AS domains
FROM filter_dns_queries GROUP BY 1, 2
