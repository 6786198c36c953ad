-- Each owner's ten best photos with both a car and a dog.
-- uses: detected_labels
SELECT owner_id, row_number() OVER (PARTITION BY owner_id ORDER BY least(car, dog) DESC, asset_id)::INT AS place,
       asset_id, least(car, dog) AS match_score
FROM (SELECT owner_id, asset_id, max(score) FILTER (label = 'car') AS car, max(score) FILTER (label = 'dog') AS dog
      FROM detected_labels GROUP BY ALL)
WHERE car IS NOT NULL AND dog IS NOT NULL
QUALIFY place <= 10
