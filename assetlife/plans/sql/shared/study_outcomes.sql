-- Study outcomes with a length that is finite or null.
SELECT
    vehicle_id,
    CASE WHEN isfinite(length_of_study_time_step) THEN length_of_study_time_step END
        AS length_of_study_time_step,
    in_study_repair
FROM vehicle_outcomes
