SELECT seq, vehicle_id AS asset_id, time_step AS time, sensor_167_hist_com FROM load_centers
