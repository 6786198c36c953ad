-- Each user's viewing habits in each month, from all plays at once.
-- uses: smart_download_decisions
WITH plays AS (
    SELECT *, date_trunc('month', ts)::DATE AS month,
           row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts) = 1 AS is_first,
           ts::DATE - dense_rank() OVER (PARTITION BY user_id ORDER BY ts::DATE)::INT AS streak,
           count(*) OVER (PARTITION BY user_id, month, isodow(ts)) AS on_weekday,
           count(*) OVER (PARTITION BY user_id, month, hour(ts)) AS in_hour
    FROM smart_download_decisions
), streaks AS (
    SELECT user_id, month, streak, count(DISTINCT ts::DATE) AS days FROM plays GROUP BY ALL
), genres AS (
    SELECT user_id, month, genre AS top_genre
    FROM (SELECT user_id, month, unnest(list_distinct(genres)) AS genre FROM plays JOIN catalog_titles USING (item_id))
    GROUP BY user_id, month, genre
    QUALIFY row_number() OVER (PARTITION BY user_id, month ORDER BY count(*) DESC, genre) = 1
)
SELECT user_id, month, count(*) AS plays, count(*) FILTER (watch_count >= 2) AS rewatches,
       count(*) FILTER (download) AS triggered, count(*) FILTER (is_first) AS new_titles,
       count(DISTINCT ts::DATE)::INT AS active_days, max(days)::INT AS longest_streak,
       first(isodow(ts) ORDER BY on_weekday DESC, isodow(ts))::INT AS peak_weekday,
       first(hour(ts) ORDER BY in_hour DESC, hour(ts))::INT AS peak_hour, top_genre
FROM plays JOIN streaks USING (user_id, month, streak) LEFT JOIN genres USING (user_id, month)
GROUP BY user_id, month, top_genre
