-- The five newest history plays overall, per user and per title.
-- uses: sync_watch_history
SELECT scope, scope_id,
       row_number() OVER (PARTITION BY scope, scope_id ORDER BY played_at DESC, user_id, item_id)::INT AS place,
       user_id, item_id, played_at, percent_watched
FROM (SELECT *, unnest(['all', 'user', 'item']) AS scope, unnest(['all', user_id, item_id]) AS scope_id
      FROM sync_watch_history)
QUALIFY place <= 5
