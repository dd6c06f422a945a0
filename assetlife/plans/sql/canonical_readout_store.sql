SELECT
    'vehicle' AS fleet, seq, split, vehicle_id::VARCHAR AS asset_id, time_step AS time,
    list_count([*COLUMNS('^sensor_')])::INT AS readings
FROM vehicle_rows
UNION ALL
SELECT
    'drive', seq, split, serial_number, (date - DATE '1970-01-01')::DOUBLE,
    list_count([*COLUMNS('^smart_')])::INT
FROM drive_rows
