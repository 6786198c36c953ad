-- Every detection with its folded label.
SELECT owner_id, asset_id, lower(trim(found.label, ' ')) AS label, found.score
FROM (SELECT owner_id, asset_id, unnest(detections) AS found FROM photo_assets)
