SELECT
    upload_id, line_no, split, serial_number AS asset_id, date AS time,
    model, capacity_bytes, failure, COLUMNS('^smart_')
FROM delivered_drive_rows WHERE readable
