-- The network that each event came from.
-- uses: valid_events
SELECT event_id, user_id, client_ip,
       CASE WHEN len(octets) <> 4 OR list_count(octets) <> 4 OR array_to_string(octets, '.') <> client_ip
                THEN 'remote'
            WHEN octets[1] = 192 AND octets[2] = 168 THEN 'local'
            WHEN octets[1] = 100 AND octets[2] BETWEEN 64 AND 127 THEN 'tailnet'
            ELSE 'remote' END AS network
FROM (SELECT *, [TRY_CAST(part AS UTINYINT) FOR part IN string_split(client_ip, '.')] AS octets FROM valid_events)
