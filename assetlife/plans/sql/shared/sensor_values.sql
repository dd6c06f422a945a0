-- One row per vehicle readout and sensor, missing values included.
SELECT seq, split, vehicle_id, feature, value
FROM vehicle_rows UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('^sensor_')))
