-- The valid names of all three list styles.
-- uses: rule_tokens
WITH named AS (
    SELECT rule_file, line_no, adblock,
           unnest(CASE WHEN adblock THEN [tokens[1][3:-2]] WHEN len(tokens) = 1 THEN tokens
                       WHEN tokens[1] IN ('0.0.0.0', '127.0.0.1') THEN tokens[2:] END) AS name
    FROM (SELECT *, len(tokens) = 1 AND tokens[1] LIKE '||%^' AS adblock FROM rule_tokens)
    WHERE starts_with(rule_file, 'block/')
)
SELECT regexp_replace(lower(name), '\.$', '') AS domain, adblock AS include_subdomains,
       rule_file AS list_name, min(line_no) AS line_no
FROM named
WHERE regexp_full_match(domain, '[a-z0-9_-]+(\.[a-z0-9_-]+)+') AND NOT regexp_matches(domain, '\.\d+$')
GROUP BY ALL
