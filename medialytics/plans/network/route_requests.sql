-- Each logged request with the route for its host.
-- uses: rule_tokens
WITH requests AS (
    SELECT DISTINCT line_id, regexp_extract(message, ' url=([^ ]*)', 1) AS url,
           regexp_extract(url, '^https?://(?:[^/?#]*@)?([^/?#]*)', 1) AS authority,
           nullif(lower(regexp_replace(authority, '\.?(:[^:\]]*)?$', '')), '') AS host
    FROM service_logs WHERE starts_with(log_file, 'access.log') AND contains(message, ' url=')
), routes AS (
    SELECT lower(tokens[1]) AS host, tokens[2] AS service, TRY_CAST(tokens[3] AS INT) AS port
    FROM rule_tokens
    WHERE rule_file = 'routes.conf' AND len(tokens) = 3 AND regexp_full_match(tokens[3], '\d+') AND port IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY lower(tokens[1]) ORDER BY line_no) = 1
)
SELECT line_id, url, host, service, port, service IS NOT NULL AS matched FROM requests LEFT JOIN routes USING (host)
