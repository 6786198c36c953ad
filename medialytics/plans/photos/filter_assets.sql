-- Photos of 2024 inside a map area.
SELECT asset_id, owner_id, coalesce(taken_at, modified_at) AS captured_at, lat, lon
FROM photo_assets
WHERE year(captured_at AT TIME ZONE 'UTC') = 2024
  AND lat BETWEEN -10 AND 60 AND lon BETWEEN -30 AND 90 AND NOT (lat = 0 AND lon = 0)
