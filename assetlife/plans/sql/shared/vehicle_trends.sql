-- Five-readout trends of five sensors, for every readout that has a vehicle.
SELECT
    seq,
    avg(sensor_171_0) OVER recent AS sensor_171_0_rolling_mean,
    stddev_samp(sensor_171_0) OVER recent AS sensor_171_0_rolling_std,
    sensor_171_0 - lag(sensor_171_0) OVER history AS sensor_171_0_diff,
    avg(sensor_666_0) OVER recent AS sensor_666_0_rolling_mean,
    stddev_samp(sensor_666_0) OVER recent AS sensor_666_0_rolling_std,
    sensor_666_0 - lag(sensor_666_0) OVER history AS sensor_666_0_diff,
    avg(sensor_427_0) OVER recent AS sensor_427_0_rolling_mean,
    stddev_samp(sensor_427_0) OVER recent AS sensor_427_0_rolling_std,
    sensor_427_0 - lag(sensor_427_0) OVER history AS sensor_427_0_diff,
    avg(sensor_837_0) OVER recent AS sensor_837_0_rolling_mean,
    stddev_samp(sensor_837_0) OVER recent AS sensor_837_0_rolling_std,
    sensor_837_0 - lag(sensor_837_0) OVER history AS sensor_837_0_diff,
    avg(sensor_167_0) OVER recent AS sensor_167_0_rolling_mean,
    stddev_samp(sensor_167_0) OVER recent AS sensor_167_0_rolling_std,
    sensor_167_0 - lag(sensor_167_0) OVER history AS sensor_167_0_diff
FROM vehicle_rows
WHERE vehicle_id IS NOT NULL
WINDOW
    history AS (PARTITION BY vehicle_id ORDER BY time_step NULLS LAST, seq),
    recent AS (history ROWS 4 PRECEDING)
