-- The five rarity flags of each title.
WITH latest_checks AS (
    SELECT item_id, seeders FROM (SELECT item_id, unnest(seeder_checks, recursive := true) FROM catalog_titles)
    WHERE checked_at IS NOT NULL AND seeders IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY checked_at DESC, seeders DESC) = 1
)
SELECT item_id,
       coalesce(regexp_matches(lower(title), 'criterion|director''s cut|restored|remastered|limited edition|'
                || 'uncut|extended|collector''s edition|special edition'), false) AS special_edition,
       coalesce(release_year < 1990 AND lower(trim(lang, ' ')) NOT IN ('en', ''), false) AS old_foreign,
       coalesce(rating >= 8.0 AND votes < 50000, false) AS hidden_gem,
       coalesce(list_has_any(genres, ['Foreign', 'World Cinema', 'Silent']), false) AS rare_genre,
       coalesce(seeders < 10, false) AS few_seeders,
       special_edition OR old_foreign OR hidden_gem OR rare_genre OR few_seeders AS is_rare
FROM catalog_titles LEFT JOIN latest_checks USING (item_id)
