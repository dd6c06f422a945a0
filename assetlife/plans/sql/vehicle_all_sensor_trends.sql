SELECT
    vehicle_id AS asset_id, time_step AS time, seq,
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
    sensor_167_0 - lag(sensor_167_0) OVER history AS sensor_167_0_diff,
    avg(sensor_167_1) OVER recent AS sensor_167_1_rolling_mean,
    stddev_samp(sensor_167_1) OVER recent AS sensor_167_1_rolling_std,
    sensor_167_1 - lag(sensor_167_1) OVER history AS sensor_167_1_diff,
    avg(sensor_167_2) OVER recent AS sensor_167_2_rolling_mean,
    stddev_samp(sensor_167_2) OVER recent AS sensor_167_2_rolling_std,
    sensor_167_2 - lag(sensor_167_2) OVER history AS sensor_167_2_diff,
    avg(sensor_167_3) OVER recent AS sensor_167_3_rolling_mean,
    stddev_samp(sensor_167_3) OVER recent AS sensor_167_3_rolling_std,
    sensor_167_3 - lag(sensor_167_3) OVER history AS sensor_167_3_diff,
    avg(sensor_167_4) OVER recent AS sensor_167_4_rolling_mean,
    stddev_samp(sensor_167_4) OVER recent AS sensor_167_4_rolling_std,
    sensor_167_4 - lag(sensor_167_4) OVER history AS sensor_167_4_diff,
    avg(sensor_167_5) OVER recent AS sensor_167_5_rolling_mean,
    stddev_samp(sensor_167_5) OVER recent AS sensor_167_5_rolling_std,
    sensor_167_5 - lag(sensor_167_5) OVER history AS sensor_167_5_diff,
    avg(sensor_167_6) OVER recent AS sensor_167_6_rolling_mean,
    stddev_samp(sensor_167_6) OVER recent AS sensor_167_6_rolling_std,
    sensor_167_6 - lag(sensor_167_6) OVER history AS sensor_167_6_diff,
    avg(sensor_167_7) OVER recent AS sensor_167_7_rolling_mean,
    stddev_samp(sensor_167_7) OVER recent AS sensor_167_7_rolling_std,
    sensor_167_7 - lag(sensor_167_7) OVER history AS sensor_167_7_diff,
    avg(sensor_167_8) OVER recent AS sensor_167_8_rolling_mean,
    stddev_samp(sensor_167_8) OVER recent AS sensor_167_8_rolling_std,
    sensor_167_8 - lag(sensor_167_8) OVER history AS sensor_167_8_diff,
    avg(sensor_167_9) OVER recent AS sensor_167_9_rolling_mean,
    stddev_samp(sensor_167_9) OVER recent AS sensor_167_9_rolling_std,
    sensor_167_9 - lag(sensor_167_9) OVER history AS sensor_167_9_diff,
    avg(sensor_520_0) OVER recent AS sensor_520_0_rolling_mean,
    stddev_samp(sensor_520_0) OVER recent AS sensor_520_0_rolling_std,
    sensor_520_0 - lag(sensor_520_0) OVER history AS sensor_520_0_diff,
    avg(sensor_903_0) OVER recent AS sensor_903_0_rolling_mean,
    stddev_samp(sensor_903_0) OVER recent AS sensor_903_0_rolling_std,
    sensor_903_0 - lag(sensor_903_0) OVER history AS sensor_903_0_diff
FROM filled_vehicle_rows
WHERE vehicle_id IS NOT NULL
WINDOW
    history AS (PARTITION BY vehicle_id ORDER BY time_step NULLS LAST, seq),
    recent AS (history ROWS 4 PRECEDING)
QUALIFY lead(seq) OVER history IS NULL
