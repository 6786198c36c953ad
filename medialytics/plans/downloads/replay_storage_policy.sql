-- Downloads and evictions replayed play by play, summed up for each day before 2026.
-- uses: smart_download_decisions, tracked_choices
WITH RECURSIVE plays AS MATERIALIZED (
    SELECT item_id, epoch_us(ts) AS played, event_id IN (SELECT event_id FROM tracked_choices) AS chosen,
           coalesce(size_bytes, 0) AS size, if(rating >= 8.5, 1000000, 180) * 86400000000 AS idle_limit,
           row_number() OVER (PARTITION BY item_id ORDER BY ts) AS turn
    FROM smart_download_decisions LEFT JOIN catalog_titles USING (item_id)
), replayed (item_id, turn, played, size, arrives, due) AS (
    SELECT DISTINCT item_id, 0::BIGINT, NULL::BIGINT, size, NULL::BIGINT, NULL::BIGINT FROM plays
    UNION ALL
    SELECT p.item_id, p.turn, p.played, p.size,
           CASE WHEN p.played <= r.due THEN r.arrives WHEN chosen THEN p.played + 1200000000 END AS arrival,
           if(arrival IS NULL, NULL, greatest(arrival, p.played) + idle_limit)
    FROM replayed r JOIN plays p ON p.item_id = r.item_id AND p.turn = r.turn + 1
), stays AS (
    SELECT size, arrives, max(due) AS due FROM replayed WHERE arrives IS NOT NULL GROUP BY item_id, size, arrives
), happenings (moment, kind, added) AS (
    SELECT played, if(played >= arrives, 'local', 'cloud'), 0::BIGINT FROM replayed WHERE turn > 0
    UNION ALL SELECT arrives, 'arrival', size FROM stays
    UNION ALL SELECT due, 'eviction', -size FROM stays
), days AS (
    SELECT make_timestamp(moment)::DATE AS day, count(*) FILTER (kind = 'local') AS local_plays,
           count(*) FILTER (kind = 'cloud') AS cloud_plays, count(*) FILTER (kind = 'arrival') AS arrivals,
           count(*) FILTER (kind = 'eviction') AS evictions, sum(added) AS added
    FROM happenings GROUP BY day HAVING day < DATE '2026-01-01'
)
SELECT * EXCLUDE (added), (sum(arrivals - evictions) OVER (ORDER BY day))::BIGINT AS titles_on_disk,
       (sum(added) OVER (ORDER BY day))::BIGINT AS bytes_on_disk
FROM days
