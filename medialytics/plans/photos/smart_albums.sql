-- One album per owner and label with at least three confident photos.
-- uses: detected_labels
SELECT owner_id, label, count(DISTINCT asset_id) AS assets,
       first(asset_id ORDER BY score DESC, asset_id) AS cover_asset_id
FROM detected_labels WHERE score >= 0.7 AND label <> ''
GROUP BY ALL HAVING assets >= 3
