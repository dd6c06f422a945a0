WITH known AS (
    SELECT * FROM drive_rows
    WHERE serial_number IS NOT NULL AND date IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY serial_number, date)
), delivered AS (
    SELECT * FROM delivered_drive_rows
    WHERE readable AND serial_number IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY serial_number, date ORDER BY upload_id DESC, line_no DESC
    ) = 1
)
SELECT
    serial_number, date, if(seq IS NULL, 'inserted', 'updated') AS action, upload_id,
    model, capacity_bytes, failure, COLUMNS('^smart_')
FROM delivered LEFT JOIN (SELECT serial_number, date, seq FROM known) USING (serial_number, date)
UNION ALL
SELECT serial_number, date, 'kept', NULL, model, capacity_bytes, failure, COLUMNS('^smart_')
FROM known ANTI JOIN delivered USING (serial_number, date)
