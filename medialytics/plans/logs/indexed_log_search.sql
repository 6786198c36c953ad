-- Every line that holds the title of a failed download or matches a fault pattern, by trying all of them.
-- uses: typed_log_lines
WITH searches (search_kind, search_text) AS (
    SELECT DISTINCT 'title', lower(trim(title, ' ')) FROM library_movies
    WHERE queue_state = 'failed' AND trim(title, ' ') <> ''
    UNION ALL
    SELECT 'pattern', unnest(['watch count for .*: 0', 'webhook.*(failed|timed out)', 'status=5[0-9][0-9]'])
)
SELECT search_kind, search_text, line_id, log_file, logged_at
FROM searches, typed_log_lines
WHERE CASE search_kind WHEN 'title' THEN contains(lower(message), search_text)
           ELSE regexp_matches(lower(message), '(?s)' || search_text) END
