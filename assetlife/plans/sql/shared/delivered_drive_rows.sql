-- The data lines of accepted daily drive files, typed, and whether each is readable.
SELECT
    upload_id, line_no, split,
    max(text) FILTER (name = 'serial_number') AS serial_number,
    max(as_date) FILTER (name = 'date') AS date,
    max(text) FILTER (name = 'model') AS model,
    max(as_bigint) FILTER (name = 'capacity_bytes') AS capacity_bytes,
    max(as_int) FILTER (name = 'failure') AS failure,
    max(as_double) FILTER (name = 'smart_1_normalized') AS smart_1_normalized,
    max(as_double) FILTER (name = 'smart_1_raw') AS smart_1_raw,
    max(as_double) FILTER (name = 'smart_2_raw') AS smart_2_raw,
    max(as_double) FILTER (name = 'smart_5_raw') AS smart_5_raw,
    max(as_double) FILTER (name = 'smart_9_raw') AS smart_9_raw,
    max(as_double) FILTER (name = 'smart_22_raw') AS smart_22_raw,
    max(as_double) FILTER (name = 'smart_187_raw') AS smart_187_raw,
    max(as_double) FILTER (name = 'smart_194_raw') AS smart_194_raw,
    max(as_double) FILTER (name = 'smart_197_raw') AS smart_197_raw,
    max(as_double) FILTER (name = 'smart_241_raw') AS smart_241_raw,
    NOT bool_or(has_surplus OR text IS NOT NULL AND CASE
        WHEN name = 'date' THEN as_date IS NULL
        WHEN name = 'capacity_bytes' THEN as_bigint IS NULL
        WHEN name = 'failure' THEN as_int IS NULL
        WHEN name SIMILAR TO 'smart_(1_normalized|(1|2|5|9|22|187|194|197|241)_raw)'
            THEN as_double IS NULL
        ELSE false
    END) AS readable
FROM upload_cells
WHERE fleet = 'drive' AND kind = 'readouts' AND list_has_all(header, ['serial_number', 'date'])
GROUP BY upload_id, line_no, split
