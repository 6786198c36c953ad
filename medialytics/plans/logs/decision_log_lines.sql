-- The lines of the decision log and its rotated files.
-- uses: typed_log_lines
SELECT * FROM typed_log_lines WHERE starts_with(log_file, 'smart_download.log')
