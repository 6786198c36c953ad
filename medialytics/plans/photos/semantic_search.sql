-- The ten own photos closest to each text search.
-- uses: own_matches
SELECT * EXCLUDE (kind) FROM own_matches WHERE kind = 'text' AND place <= 10
