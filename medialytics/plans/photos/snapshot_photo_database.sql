-- What two nightly snapshots restore.
SELECT unnest(['20260101_030000', '20260102_030000']) AS snapshot, asset_id, owner_id, file_name, checksum,
       taken_at, albums, len(embedding)::INT AS embedding_size, len(faces)::INT AS face_count,
       len(detections)::INT AS detection_count
FROM photo_assets
