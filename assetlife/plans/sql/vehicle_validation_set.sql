SELECT
    vehicle_id, time_step, COLUMNS('^sensor_'), spec_0, spec_1, spec_2, spec_3, spec_4,
    class_label AS label
FROM vehicles_by_split JOIN specifications USING (vehicle_id) JOIN vehicle_labels USING (vehicle_id)
WHERE split = 'validation'
