-- Each query once, with its normalised name.
SELECT DISTINCT query_id, ts, client_ip, regexp_replace(lower(trim(qname, ' ')), '\.$', '') AS domain
FROM dns_queries
