-- Queries per UTC hour and verdict.
-- uses: filter_dns_queries
SELECT time_bucket(INTERVAL 1 HOUR, ts) AS hour_start, verdict, count(*) AS queries
FROM filter_dns_queries GROUP BY ALL
