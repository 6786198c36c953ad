-- Every delivered message once, typed, with its first fault.
WITH messages AS (
    SELECT event_id, ts,
           CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS body
    FROM (SELECT DISTINCT event_id, ts, payload FROM playback_webhooks)
), fields AS (
    SELECT event_id, ts, body,
           [CASE WHEN json_type(field) = 'VARCHAR' THEN field ->> '$' END FOR field IN json_extract(body, [
               '$.Event', '$.UserId', '$.User.Name', '$.ItemId', '$.PlaybackInfo.PlayMethod',
               '$.Session.RemoteEndPoint', '$.Session.Client', '$.Session.DeviceName'])] AS texts,
           [CASE WHEN json_type(field) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(field ->> '$' AS BIGINT) END
               FOR field IN json_extract(body, ['$.Item.RunTimeTicks', '$.PlaybackInfo.PositionTicks'])] AS ticks
    FROM messages
)
SELECT event_id, ts, texts[1] AS event, texts[2] AS user_id, texts[3] AS user_name, texts[4] AS item_id,
       ticks[1] AS runtime_ticks, ticks[2] AS position_ticks, texts[5] AS play_method,
       texts[6] AS client_ip, texts[7] AS client, texts[8] AS device,
       CASE WHEN body IS NULL THEN 'malformed'
            WHEN coalesce(texts[2], '') = '' THEN 'missing_user'
            WHEN coalesce(texts[4], '') = '' THEN 'missing_item'
            WHEN coalesce(texts[1], '') NOT IN ('PlaybackStart', 'PlaybackProgress', 'PlaybackStop')
                THEN 'unknown_event'
       END AS error
FROM fields
