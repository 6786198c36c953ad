WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
        unnest([concat_ws(' ', words[i], words[i + 1], words[i + 2], words[i + 3])
                FOR i IN generate_series(1, greatest(len(words) - 3, 1))]) AS shingle
    FROM worded WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
meetings AS (
    SELECT a.doc_id AS a_id, b.doc_id AS b_id, count(*) AS common
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL),
links AS MATERIALIZED (
    SELECT a_id, b_id FROM meetings JOIN sizes a ON a.doc_id = a_id JOIN sizes b ON b.doc_id = b_id
    WHERE 100 * common >= 85 * (a.size + b.size - common)),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, b_id FROM reach JOIN links ON a_id = reached)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(reached) AS component_id
FROM reach LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
