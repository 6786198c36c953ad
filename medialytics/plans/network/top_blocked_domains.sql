-- The ten most often blocked domains of each day.
-- uses: filter_dns_queries
SELECT day, row_number() OVER (PARTITION BY day ORDER BY queries DESC, domain)::INT AS place,
       domain, queries, client_count
FROM (SELECT (ts AT TIME ZONE 'UTC')::DATE AS day, domain, count(*) AS queries,
             count(DISTINCT client_ip) AS client_count
      FROM filter_dns_queries WHERE verdict = 'blocked' GROUP BY ALL)
QUALIFY place <= 10
