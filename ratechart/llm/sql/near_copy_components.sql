-- Each document with the smallest one that similarities of 0.9 on three-word shingles lead to.
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[start:start + 2], ' ')
        FOR start IN range(1, greatest(len(words) - 1, 2))
    ]) AS shingle
    FROM worded
    WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id AS source, b.doc_id AS target
    FROM sized AS a JOIN sized AS b USING (shingle)
    GROUP BY source, target, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS source FROM documents
    UNION
    SELECT doc_id, target FROM reached JOIN links USING (source)
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE doc_id = reached.doc_id) AS n_shingles,
       min(source) AS component_id
FROM reached
GROUP BY doc_id
