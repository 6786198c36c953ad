-- The verdict on each query.
-- uses: asked_domains, dns_client_access, rule_tokens, blocklist_hits
WITH rewritten AS (
    SELECT domain, pattern, answer
    FROM (SELECT DISTINCT domain FROM asked_domains)
    JOIN (SELECT lower(tokens[1]) AS pattern, tokens[2] AS answer, starts_with(tokens[1], '*.') AS wild, line_no
          FROM rule_tokens WHERE rule_file = 'rewrites.conf' AND len(tokens) = 2)
      ON CASE WHEN wild THEN ends_with(domain, pattern[2:]) ELSE domain = pattern END
    QUALIFY row_number() OVER (PARTITION BY domain ORDER BY wild, len(pattern) DESC, line_no) = 1
), blocked AS (
    SELECT domain, arg_max(listed, len(listed)) AS listed FROM blocklist_hits GROUP BY domain
)
SELECT query_id, ts, q.client_ip, q.domain,
       CASE WHEN NOT allowed THEN 'refused' WHEN coalesce(q.domain, '') = '' THEN 'invalid'
            WHEN pattern IS NOT NULL THEN 'rewritten' WHEN listed IS NOT NULL THEN 'blocked'
            ELSE 'forwarded' END AS verdict,
       CASE verdict WHEN 'rewritten' THEN pattern WHEN 'blocked' THEN listed END AS matched_rule,
       CASE verdict WHEN 'rewritten' THEN r.answer WHEN 'blocked' THEN '0.0.0.0' END AS answer
FROM asked_domains q
JOIN dns_client_access a ON a.client_ip IS NOT DISTINCT FROM q.client_ip
LEFT JOIN rewritten r ON r.domain = q.domain
LEFT JOIN blocked b ON b.domain = q.domain
