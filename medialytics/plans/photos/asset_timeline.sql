-- Each owner's photos per day, month and year.
SELECT owner_id, grain, date_trunc(grain, coalesce(taken_at, modified_at) AT TIME ZONE 'UTC')::DATE AS period_start,
       count(*) AS assets
FROM (SELECT *, unnest(['day', 'month', 'year']) AS grain FROM photo_assets)
GROUP BY ALL
