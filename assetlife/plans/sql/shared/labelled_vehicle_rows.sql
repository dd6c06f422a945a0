-- Training readouts of vehicles with an outcome, with remaining life and class.
SELECT
    *,
    CASE WHEN in_study_repair = 1 AND length_of_study_time_step - time_step IS NOT NULL
        THEN greatest(length_of_study_time_step - time_step, 0)
    END AS rul,
    CASE
        WHEN rul <= 6 THEN 4 WHEN rul <= 12 THEN 3
        WHEN rul <= 24 THEN 2 WHEN rul <= 48 THEN 1 ELSE 0
    END AS label
FROM vehicle_rows JOIN study_outcomes USING (vehicle_id)
WHERE split = 'train'
