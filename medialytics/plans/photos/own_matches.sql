-- Every saved search against each of its user's assets, ranked by the best cosine.
-- uses: usable_vectors
SELECT kind, user_id, search_no,
       row_number() OVER (PARTITION BY user_id, search_no ORDER BY similarity DESC, asset_id)::INT AS place,
       asset_id, similarity
FROM (
    SELECT kind, owner_id AS user_id, s.id::INT AS search_no, a.id AS asset_id,
           max(list_dot_product(s.embedding, a.embedding)
               / sqrt(list_dot_product(s.embedding, s.embedding) * list_dot_product(a.embedding, a.embedding)))
               AS similarity
    FROM usable_vectors s JOIN usable_vectors a USING (kind, owner_id)
    WHERE s.role = 'search' AND a.role = 'asset'
    GROUP BY ALL
)
