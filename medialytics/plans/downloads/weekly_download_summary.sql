-- Downloads per week from Monday, with a running total of their bytes.
-- uses: local_movies
SELECT *, (sum(total_bytes) OVER (ORDER BY week_start))::BIGINT AS running_bytes
FROM (
    SELECT date_trunc('week', imported_at AT TIME ZONE 'UTC')::DATE AS week_start, count(*) AS movies,
           coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes
    FROM local_movies WHERE imported_at IS NOT NULL GROUP BY ALL
)
