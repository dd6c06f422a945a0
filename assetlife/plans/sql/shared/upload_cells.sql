-- One row per data line and header name: the field's text, and what it reads as under each type.
WITH cells AS (
    SELECT *, unnest(header) AS name, unnest(list_resize(fields, len(header))) AS field
    FROM upload_lines WHERE line_no > 1
)
SELECT
    upload_id, line_no, fleet, kind, split, header, has_surplus, name,
    CASE WHEN field NOT IN ('', 'NA', 'N/A', 'NaN', 'null', 'NULL') THEN field END AS text,
    CASE WHEN text SIMILAR TO '[+-]?[0-9]+' THEN try_cast(text AS BIGINT) END AS as_bigint,
    try_cast(as_bigint AS INT) AS as_int,
    CASE
        WHEN text SIMILAR TO '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'
            AND isfinite(try_cast(text AS DOUBLE))
        THEN try_cast(text AS DOUBLE)
    END AS as_double,
    CASE WHEN text SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND text >= '0001'
        THEN try_cast(text AS DATE)
    END AS as_date
FROM cells
