-- Tracker rows per release group.
SELECT release_group, count(*) AS total FROM conversion_attempts GROUP BY ALL
