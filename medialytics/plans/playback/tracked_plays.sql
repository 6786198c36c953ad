-- Finished plays of tracked users.
-- uses: completed_plays
SELECT * FROM completed_plays WHERE user_id IN (SELECT user_id FROM viewers WHERE tracked)
