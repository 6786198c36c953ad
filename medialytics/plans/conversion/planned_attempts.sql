-- Every attempt with the plan that its container and codec call for.
SELECT *, CASE WHEN wrapper = 'mp4' THEN 'skip_mp4' WHEN video = 'av1' THEN 'skip_av1'
               WHEN wrapper = 'mkv' AND video IN ('hevc', 'h264', 'h265') THEN 'remux'
               ELSE 'unsupported' END AS plan
FROM (SELECT *, regexp_replace(lower(container), '[ .]', '', 'g') AS wrapper,
             regexp_replace(lower(codec), '[ .]', '', 'g') AS video
      FROM conversion_attempts)
