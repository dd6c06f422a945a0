SELECT vehicle_id AS asset_id, time_step AS time, seq, split, COLUMNS('^sensor_')
FROM latest_vehicle_rows
