-- The header and every non-empty line of each upload, split into fields.
WITH files AS (
    SELECT
        upload_id, kind, split,
        lower(trim(dataset, ' ' || chr(9) || chr(10) || chr(13))) AS fleet,
        coalesce(body, '') = '' AS is_empty,
        regexp_split_to_array(regexp_replace(coalesce(body, ''), '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM csv_uploads
), numbered AS (
    SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no
    FROM files
), parsed AS (
    SELECT
        * EXCLUDE (line),
        [
            CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS fields
    FROM numbered WHERE line_no = 1 OR line <> ''
)
SELECT
    *,
    first_value(fields) OVER (PARTITION BY upload_id ORDER BY line_no) AS header,
    len(fields) > len(header) AS has_surplus
FROM parsed
