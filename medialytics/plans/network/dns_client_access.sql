-- The longest address range that holds each client.
-- uses: rule_tokens
WITH clients AS (
    SELECT client_ip, count(DISTINCT query_id) AS queries FROM dns_queries GROUP BY client_ip
), range_lines AS (
    SELECT split_part(tokens[1], '/', 1) AS address, TRY_CAST(split_part(tokens[1], '/', 2) AS INT) AS bits,
           tokens[2] = 'allow' AS allows
    FROM rule_tokens
    WHERE rule_file = 'ranges.conf' AND len(tokens) = 2 AND tokens[2] IN ('allow', 'refuse')
      AND regexp_full_match(tokens[1], '[^/]+/\d+')
), digits AS (
    SELECT address, array_to_string([lpad(bin(octet), 8, '0') FOR octet IN octets], '') AS binary_digits
    FROM (SELECT address, [TRY_CAST(part AS UTINYINT) FOR part IN string_split(address, '.')] AS octets
          FROM (SELECT client_ip AS address FROM clients UNION SELECT address FROM range_lines))
    WHERE len(octets) = 4 AND list_count(octets) = 4 AND array_to_string(octets, '.') = address
)
SELECT client_ip, queries, coalesce(allows, false) AS allowed, bits AS prefix_bits
FROM clients
LEFT JOIN digits own ON own.address = client_ip
LEFT JOIN (SELECT * FROM range_lines JOIN digits USING (address) WHERE bits <= 32) ranges
       ON left(own.binary_digits, bits) = left(ranges.binary_digits, bits)
QUALIFY row_number() OVER (PARTITION BY client_ip ORDER BY bits DESC, allows) = 1
