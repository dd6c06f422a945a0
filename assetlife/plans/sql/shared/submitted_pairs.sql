-- Submitted predictions with their true class. The cost is null if either class is invalid.
WITH paired AS (
    SELECT
        'vehicle' AS fleet, model_name, 'validation' AS split, id,
        class_label AS truth, label AS prediction
    FROM vehicle_submissions JOIN vehicle_labels ON id = vehicle_id
    UNION ALL
    SELECT 'drive', model_name, split, id, known.label, guessed.label
    FROM drive_submissions AS guessed JOIN drive_labels AS known USING (id)
)
SELECT * FROM paired LEFT JOIN fleet_costs USING (fleet, truth, prediction)
