-- The positive decisions of tracked users.
-- uses: smart_download_decisions
SELECT * FROM smart_download_decisions WHERE download AND user_id IN (SELECT user_id FROM viewers WHERE tracked)
