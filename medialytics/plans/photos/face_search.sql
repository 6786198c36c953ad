-- Up to twenty own photos with a face close to each picked one.
-- uses: own_matches
SELECT * EXCLUDE (kind) FROM own_matches WHERE kind = 'face' AND similarity >= 0.7 AND place <= 20
