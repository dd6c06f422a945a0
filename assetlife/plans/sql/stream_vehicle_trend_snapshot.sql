SELECT
    vehicle_id AS asset_id, time_step AS time, seq,
    COLUMNS('_(rolling_mean|rolling_std|diff)$'), sensor_167_hist_com
FROM load_centers JOIN vehicle_trends USING (seq)
WHERE seq IN (SELECT seq FROM latest_vehicle_rows)
