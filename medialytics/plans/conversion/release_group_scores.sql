-- The lower Wilson bound of each group's success rate, with advice and rank.
WITH counts AS (
    SELECT release_group, count(*) AS files, count(*) FILTER (success) AS succeeded,
           files::DOUBLE AS n, succeeded / files AS p, 1.96::DOUBLE AS z
    FROM conversion_attempts WHERE success IS NOT NULL AND release_group <> '' GROUP BY release_group
)
SELECT release_group, files, succeeded,
       CASE WHEN succeeded = 0 THEN 0
            ELSE 100 * (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n)
       END AS score,
       CASE WHEN files < 5 THEN 'unrated' WHEN succeeded * 10 >= files * 9 THEN 'prefer'
            WHEN succeeded * 10 <= files * 8 THEN 'avoid' ELSE 'neutral' END AS advice,
       CASE WHEN files >= 5 THEN dense_rank() OVER (PARTITION BY files >= 5 ORDER BY score DESC)::INT END AS score_rank
FROM counts
