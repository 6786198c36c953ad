-- Who may see which photo, by the most direct route.
WITH grants AS (
    SELECT user_id, unnest(photo_grants, recursive := true) FROM viewers
), routes AS (
    SELECT user_id, asset_id, 1 AS route FROM viewers JOIN photo_assets ON owner_id = user_id
    UNION ALL
    SELECT user_id, asset_id, 2 FROM grants JOIN photo_assets ON kind = 'partner' AND subject = owner_id
    UNION ALL
    SELECT user_id, asset_id, 3 FROM grants JOIN photo_assets ON kind = 'album' AND list_contains(albums, subject)
    UNION ALL
    SELECT user_id, asset_id, 4 FROM grants JOIN photo_assets ON kind = 'link' AND list_contains(link_keys, subject)
)
SELECT user_id, asset_id, ['owner', 'partner', 'album', 'link'][min(route)] AS via FROM routes GROUP BY ALL
