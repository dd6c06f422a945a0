SELECT
    vehicle_id,
    length_of_study_time_step AS rul,
    CASE
        WHEN rul <= 6 THEN 4 WHEN rul <= 12 THEN 3
        WHEN rul <= 24 THEN 2 WHEN rul <= 48 THEN 1 ELSE 0
    END AS vehicle_class,
    CASE WHEN rul <= 10 THEN 2 WHEN rul <= 20 THEN 1 ELSE 0 END AS drive_class
FROM study_outcomes
