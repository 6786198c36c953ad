-- The messages without a fault.
-- uses: ingest_playback_webhooks
SELECT * EXCLUDE (error) FROM ingest_playback_webhooks WHERE error IS NULL
