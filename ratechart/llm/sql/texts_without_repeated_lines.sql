-- Each document without the lines that lie in a later occurrence of three lines that are not blank.
WITH lines AS (
    SELECT doc_id, unnest(string_split(text, chr(10))) AS line,
           generate_subscripts(string_split(text, chr(10)), 1) AS number
    FROM documents
    WHERE text <> ''
), filled AS (
    SELECT doc_id, number, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare
    FROM lines
    WHERE bare <> ''
), windows AS (
    SELECT doc_id, number AS first_line, lead(number, 2) OVER text AS last_line,
           [bare, lead(bare, 1) OVER text, lead(bare, 2) OVER text] AS content
    FROM filled
    WINDOW text AS (PARTITION BY doc_id ORDER BY number)
    QUALIFY last_line IS NOT NULL
), later AS (
    SELECT * FROM windows
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, first_line) > 1
), judged AS (
    SELECT *, EXISTS (
        FROM later WHERE later.doc_id = lines.doc_id AND number BETWEEN first_line AND last_line
    ) AS removed
    FROM lines
)
SELECT doc_id,
       coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT removed), any_value(blank))
           AS text,
       count(line)::INT AS n_lines, count(line) FILTER (removed)::INT AS n_removed_lines
FROM (SELECT doc_id, left(text, 0) AS blank FROM documents)
LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
