WITH lines AS (
    SELECT
        upload_id, line_no,
        max(as_bigint) FILTER (name = 'vehicle_id') AS vehicle_id,
        max(as_double) FILTER (name = 'length_of_study_time_step') AS study_length,
        max(as_int) FILTER (name = 'in_study_repair') AS repaired
    FROM upload_cells
    WHERE fleet = 'vehicle' AND kind = 'outcomes' AND NOT has_surplus
        AND list_has_all(header, ['vehicle_id', 'length_of_study_time_step', 'in_study_repair'])
    GROUP BY upload_id, line_no
    HAVING NOT bool_or(text IS NOT NULL AND (
        name = 'length_of_study_time_step' AND as_double IS NULL
        OR name = 'in_study_repair' AND as_int IS NULL
    ))
), delivered AS (
    SELECT * FROM lines
    QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY upload_id DESC, line_no DESC) = 1
), revised AS (
    SELECT
        seq, vehicle_id,
        CASE WHEN repaired = 1 THEN study_length - time_step END AS life,
        CASE
            WHEN life <= 6 THEN 4 WHEN life <= 12 THEN 3
            WHEN life <= 24 THEN 2 WHEN life <= 48 THEN 1 ELSE 0
        END AS new_label
    FROM vehicle_rows JOIN delivered USING (vehicle_id)
    WHERE split = 'train'
)
SELECT seq, vehicle_id, old_label, new_label
FROM revised LEFT JOIN (SELECT seq, label AS old_label FROM labelled_vehicle_rows) USING (seq)
WHERE old_label IS DISTINCT FROM new_label
