WITH files AS (
    SELECT upload_id, fleet AS named, kind, is_empty, header, count(*) - 1 AS data_lines
    FROM upload_lines GROUP BY ALL
)
SELECT
    upload_id,
    CASE WHEN named IN ('vehicle', 'drive') THEN named END AS fleet,
    CASE
        WHEN fleet IS NULL THEN 'unknown_dataset'
        WHEN is_empty THEN 'empty'
        WHEN NOT list_contains(header, CASE
            WHEN fleet = 'vehicle' THEN 'vehicle_id'
            WHEN kind = 'labels' THEN 'id'
            ELSE 'serial_number'
        END) THEN 'missing_id'
        WHEN kind = 'readouts'
            AND NOT list_contains(header, if(fleet = 'vehicle', 'time_step', 'date'))
            THEN 'missing_time'
        WHEN kind = 'outcomes'
            AND NOT list_has_all(header, ['length_of_study_time_step', 'in_study_repair'])
            THEN 'missing_outcome'
        ELSE 'ok'
    END AS status,
    data_lines
FROM files
