-- Every asked domain with every blocklist entry that covers it.
-- uses: asked_domains, compile_blocklists
SELECT a.domain, b.domain AS listed, b.include_subdomains, b.list_name
FROM (SELECT DISTINCT domain FROM asked_domains) a
JOIN compile_blocklists b ON string_split(a.domain, '.')[-2:] = string_split(b.domain, '.')[-2:]
WHERE a.domain = b.domain OR (b.include_subdomains AND ends_with(a.domain, '.' || b.domain))
