-- Vehicle readouts with every NaN and infinity turned into null.
SELECT
    seq, split, vehicle_id,
    CASE WHEN isfinite(time_step) THEN time_step END AS time_step,
    CASE WHEN isfinite(COLUMNS('^sensor_.*')) THEN COLUMNS('^sensor_.*') END AS "\0"
FROM vehicle_readouts
