-- Each line of the returns with its status, and its typed values if it is accepted.
WITH records AS (
    SELECT file_id, line_no,
           regexp_replace(
               CASE WHEN line_no = 1 THEN regexp_replace(line_text, '^\x{FEFF}', '')
                    ELSE line_text END, '\r$', '') AS record
    FROM feed_file_lines
), split AS (
    SELECT *,
           CASE WHEN regexp_full_match(record, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*')
                THEN [trim(CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END, ' ')
                      FOR f IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]
           END AS fields
    FROM records
), headers AS (
    SELECT file_id, [lower(f) FOR f IN fields] AS heading
    FROM split
    WHERE line_no = 1
      AND list_sort([lower(f) FOR f IN fields IF lower(f) IN
                     ('org_type', 'org_code', 'measure', 'measure_value', 'snapshot_date')])
          = ['measure', 'measure_value', 'org_code', 'org_type', 'snapshot_date']
), texts AS (
    SELECT file_id, line_no, heading, fields,
           fields[list_position(heading, 'org_type')] AS type_text,
           fields[list_position(heading, 'org_code')] AS code_text,
           fields[list_position(heading, 'measure')] AS measure_text,
           fields[list_position(heading, 'measure_value')] AS value_text,
           fields[list_position(heading, 'snapshot_date')] AS date_text
    FROM split LEFT JOIN headers USING (file_id)
    WHERE line_no > 1 AND record <> ''
), judged AS (
    SELECT *,
           CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}')
                 AND date_text NOT LIKE '%0000%'
                THEN try_strptime(date_text, ['%Y-%m-%d', '%d/%m/%Y'])::DATE END AS parsed_date,
           CASE WHEN heading IS NULL THEN 'bad_header'
                WHEN len(fields) IS DISTINCT FROM len(heading) THEN 'bad_shape'
                WHEN '' IN (type_text, code_text, measure_text) THEN 'missing_key'
                WHEN parsed_date IS NULL THEN 'bad_date'
                WHEN NOT regexp_full_match(value_text, '|\*|-?\d{1,14}(\.\d{1,4})?')
                    THEN 'bad_value'
                ELSE 'ok' END AS status
    FROM texts
)
SELECT file_id, line_no, status,
       CASE WHEN status = 'ok' THEN type_text END AS org_type,
       CASE WHEN status = 'ok' THEN code_text END AS org_code,
       CASE WHEN status = 'ok' THEN measure_text END AS measure,
       CASE WHEN status = 'ok' THEN try_cast(value_text AS DECIMAL(18, 4)) END AS measure_value,
       CASE WHEN status = 'ok' THEN parsed_date END AS snapshot_date
FROM judged
