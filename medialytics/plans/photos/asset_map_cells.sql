-- Each owner's photos per half-degree cell.
SELECT owner_id, floor(lat * 2)::INT AS lat_cell, floor(lon * 2)::INT AS lon_cell, count(*) AS assets
FROM photo_assets
WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND NOT (lat = 0 AND lon = 0)
GROUP BY ALL
