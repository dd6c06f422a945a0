WITH named AS (
    SELECT fleet, kind, name, count(DISTINCT upload_id) AS files
    FROM (SELECT *, unnest(header) AS name FROM upload_lines WHERE line_no = 1)
    WHERE fleet IN ('vehicle', 'drive') AND NOT is_empty
    GROUP BY ALL
), fields AS (
    SELECT * FROM upload_cells WHERE NOT has_surplus
)
SELECT
    fleet, kind, name AS column_name, files,
    count(text) AS observed,
    CASE
        WHEN observed = 0 THEN 'double'
        WHEN count(as_bigint) = observed THEN 'bigint'
        WHEN count(as_double) = observed THEN 'double'
        ELSE 'string'
    END AS inferred_type
FROM named LEFT JOIN fields USING (fleet, kind, name)
GROUP BY fleet, kind, name, files
