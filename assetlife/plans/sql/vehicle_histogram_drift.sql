SELECT
    seq, vehicle_id AS asset_id, time_step AS time, sensor_167_hist_com,
    CASE WHEN vehicle_id IS NOT NULL
        THEN sensor_167_hist_com - lag(sensor_167_hist_com) OVER history
    END AS drift
FROM load_centers
WINDOW history AS (PARTITION BY vehicle_id ORDER BY time_step NULLS LAST, seq)
