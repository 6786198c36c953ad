-- Sessions split by pauses of more than 30 minutes.
-- uses: valid_events, completed_plays
WITH gaps AS (
    SELECT *, coalesce(epoch_us(ts) - lag(epoch_us(ts)) OVER pair > 30 * 60000000, true) AS opens
    FROM valid_events WINDOW pair AS (PARTITION BY user_id, item_id ORDER BY ts, event_id)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY user_id, item_id ORDER BY ts, event_id) AS session_no,
           event_id IN (SELECT event_id FROM completed_plays) AS finished
    FROM gaps
)
SELECT user_id, item_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS events,
       max(position_ticks) AS furthest_ticks, bool_or(finished) AS completed
FROM numbered GROUP BY user_id, item_id, session_no
