SELECT
    upload_id, line_no, split,
    max(as_bigint) FILTER (name = 'vehicle_id') AS asset_id,
    max(as_double) FILTER (name = 'time_step') AS time,
    max(as_double) FILTER (name = 'sensor_171_0') AS sensor_171_0,
    max(as_double) FILTER (name = 'sensor_666_0') AS sensor_666_0,
    max(as_double) FILTER (name = 'sensor_427_0') AS sensor_427_0,
    max(as_double) FILTER (name = 'sensor_837_0') AS sensor_837_0,
    max(as_double) FILTER (name = 'sensor_167_0') AS sensor_167_0,
    max(as_double) FILTER (name = 'sensor_167_1') AS sensor_167_1,
    max(as_double) FILTER (name = 'sensor_167_2') AS sensor_167_2,
    max(as_double) FILTER (name = 'sensor_167_3') AS sensor_167_3,
    max(as_double) FILTER (name = 'sensor_167_4') AS sensor_167_4,
    max(as_double) FILTER (name = 'sensor_167_5') AS sensor_167_5,
    max(as_double) FILTER (name = 'sensor_167_6') AS sensor_167_6,
    max(as_double) FILTER (name = 'sensor_167_7') AS sensor_167_7,
    max(as_double) FILTER (name = 'sensor_167_8') AS sensor_167_8,
    max(as_double) FILTER (name = 'sensor_167_9') AS sensor_167_9,
    max(as_double) FILTER (name = 'sensor_520_0') AS sensor_520_0,
    max(as_double) FILTER (name = 'sensor_903_0') AS sensor_903_0
FROM upload_cells
WHERE fleet = 'vehicle' AND kind = 'readouts' AND list_has_all(header, ['vehicle_id', 'time_step'])
GROUP BY upload_id, line_no, split
HAVING NOT bool_or(has_surplus OR text IS NOT NULL AND CASE
    WHEN name = 'vehicle_id' THEN as_bigint IS NULL
    WHEN name SIMILAR TO 'time_step|sensor_(171|666|427|837|520|903)_0|sensor_167_[0-9]'
        THEN as_double IS NULL
    ELSE false
END)
