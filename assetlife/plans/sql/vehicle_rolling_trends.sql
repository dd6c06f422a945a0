SELECT seq, vehicle_id AS asset_id, time_step AS time, COLUMNS('_(rolling_mean|rolling_std|diff)$')
FROM vehicle_rows LEFT JOIN vehicle_trends USING (seq)
