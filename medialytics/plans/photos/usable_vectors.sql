-- The photo, face and search vectors that are complete, finite and not all zero.
SELECT role, kind, owner_id, id, embedding::DOUBLE[] AS embedding
FROM (
    SELECT 'asset' AS role, 'text' AS kind, owner_id, asset_id AS id, embedding FROM photo_assets
    UNION ALL
    SELECT 'asset', 'face', owner_id, asset_id, face.embedding FROM (SELECT *, unnest(faces) AS face FROM photo_assets)
    UNION ALL
    SELECT 'search', saved.kind, user_id, place, saved.embedding
    FROM (SELECT user_id, unnest(searches) AS saved, generate_subscripts(searches, 1) AS place FROM viewers)
)
WHERE len(embedding) = CASE kind WHEN 'text' THEN 64 WHEN 'face' THEN 32 END
  AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
