-- What the downloads of each rule were good for.
-- uses: title_matches, sync_watch_history
WITH asked AS (
    SELECT * REPLACE (coalesce(reason, 'unknown') AS reason), state = 'completed' AND ended_at IS NOT NULL AS arrived
    FROM download_history
), served AS (
    SELECT request_id, reason, p.user_id, p.item_id, played_at
    FROM asked JOIN title_matches USING (movie_id) JOIN sync_watch_history p USING (item_id)
    WHERE arrived AND percent_watched >= 90 AND played_at > ended_at AND (played_at >= removed_at) IS NOT TRUE
), judged AS (
    SELECT *, arrived AND request_id NOT IN (SELECT request_id FROM served) AS idle FROM asked
)
SELECT reason, count(*) AS requests, count(*) FILTER (state = 'failed') AS failed,
       count(*) FILTER (arrived) AS downloads,
       (SELECT count(DISTINCT (s.user_id, item_id, played_at)) FROM served s WHERE s.reason = j.reason) AS local_plays,
       count(*) FILTER (idle) AS unused, coalesce(sum(size_bytes) FILTER (arrived), 0)::BIGINT AS total_bytes,
       coalesce(sum(size_bytes) FILTER (idle), 0)::BIGINT AS unused_bytes
FROM judged j GROUP BY reason
