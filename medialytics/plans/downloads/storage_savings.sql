-- Titles and bytes kept, against keeping every watched title.
-- uses: smart_download_decisions
SELECT count(*) AS watched_titles, count(*) FILTER (kept) AS kept_titles,
       coalesce(sum(size_bytes), 0)::BIGINT AS bytes_all,
       coalesce(sum(size_bytes) FILTER (kept), 0)::BIGINT AS bytes_kept,
       100 * (bytes_all - bytes_kept)::DOUBLE / nullif(bytes_all, 0) AS saved_pct
FROM (SELECT item_id, bool_or(download) AS kept FROM smart_download_decisions GROUP BY item_id)
LEFT JOIN catalog_titles USING (item_id)
