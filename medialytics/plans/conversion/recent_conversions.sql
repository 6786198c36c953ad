-- The five newest tracker rows.
SELECT conversion_id, row_number() OVER (ORDER BY attempted_at DESC NULLS LAST, conversion_id DESC)::INT AS place,
       attempted_at, file_path, release_group, hdr_type, success
FROM conversion_attempts QUALIFY place <= 5
