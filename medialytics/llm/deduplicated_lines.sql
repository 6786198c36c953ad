WITH split AS (SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents),
numbered AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split),
windows AS (
    SELECT doc_id, line_no, line || chr(10) || lead(line, 1) OVER w || chr(10) || lead(line, 2) OVER w AS passage
    FROM numbered WINDOW w AS (PARTITION BY doc_id ORDER BY line_no)),
later AS (
    SELECT doc_id, line_no FROM windows WHERE regexp_matches(passage, '[^\x20\x09-\x0D]')
    QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, line_no) > 1),
covered AS (SELECT DISTINCT doc_id, line_no + unnest([0, 1, 2]) AS line_no, true AS gone FROM later),
rebuilt AS (
    SELECT doc_id, count(gone) AS removed_lines,
        coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (gone IS NULL), '') AS text
    FROM numbered LEFT JOIN covered USING (doc_id, line_no) GROUP BY doc_id)
SELECT doc_id, rebuilt.text, coalesce(removed_lines, 0)::INTEGER AS removed_lines
FROM documents LEFT JOIN rebuilt USING (doc_id)
