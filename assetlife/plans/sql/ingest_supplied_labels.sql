WITH cells AS (
    SELECT *, if(list_contains(header, 'class_label'), 'class_label', header[-1]) AS source_column
    FROM upload_cells WHERE fleet = 'vehicle' AND kind = 'labels' AND NOT has_surplus
)
SELECT
    upload_id, line_no,
    max(as_bigint) FILTER (name = 'vehicle_id') AS vehicle_id,
    source_column,
    max(try_cast(trunc(as_double) AS INT)) FILTER (name = source_column) AS label
FROM cells
GROUP BY upload_id, line_no, source_column
HAVING vehicle_id IS NOT NULL AND label IS NOT NULL
