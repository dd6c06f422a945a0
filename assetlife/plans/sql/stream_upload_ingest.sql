WITH files AS (
    SELECT upload_id, list_has_all(header, ['serial_number', 'date']) AS accepted
    FROM upload_lines WHERE fleet = 'drive' AND kind = 'readouts' AND line_no = 1
)
SELECT
    upload_id, accepted,
    count(*) FILTER (readable) AS loaded,
    count(*) FILTER (NOT readable) AS quarantined
FROM files LEFT JOIN delivered_drive_rows USING (upload_id)
GROUP BY ALL
