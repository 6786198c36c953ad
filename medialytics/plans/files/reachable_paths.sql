-- Every path that is listed or shown by the mount.
-- uses: union_cloud_listings
SELECT file_path AS path FROM file_listings UNION SELECT mount_path FROM union_cloud_listings
