SELECT
    vehicle_id, time_step, COLUMNS('^sensor_'), spec_0, spec_1, spec_2, spec_3, spec_4, rul, label
FROM labelled_vehicle_rows JOIN specifications USING (vehicle_id)
WHERE seq IN (SELECT seq FROM vehicles_by_split)
