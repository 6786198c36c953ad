-- Outcomes overall, of the successes, per HDR type and per day.
WITH ran AS (
    SELECT * FROM conversion_attempts WHERE success IS NOT NULL
), labelled AS (
    SELECT 'summary' AS section, 'all' AS label, * FROM ran
    UNION ALL BY NAME
    SELECT 'success' AS section, 'all' AS label, * FROM ran WHERE success
    UNION ALL BY NAME
    SELECT 'hdr' AS section, hdr_type AS label, * FROM ran
    UNION ALL BY NAME
    SELECT 'activity' AS section, strftime(attempted_at AT TIME ZONE 'UTC', '%Y-%m-%d') AS label, * FROM ran
    UNION ALL BY NAME
    SELECT unnest(['summary', 'success']) AS section, 'all' AS label
)
SELECT section, label, count(success) AS files, count(*) FILTER (success) AS succeeded,
       count(*) FILTER (NOT success) AS failed,
       100 * succeeded / nullif(files, 0) AS success_pct, 100 * failed / nullif(files, 0) AS failure_pct,
       sum(input_bytes)::BIGINT AS total_bytes, avg(input_bytes) / 1e9 AS mean_gb, avg(duration_s) / 60 AS mean_minutes
FROM labelled GROUP BY section, label
