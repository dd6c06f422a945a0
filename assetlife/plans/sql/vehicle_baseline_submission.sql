SELECT DISTINCT vehicle_id AS id, 0 AS label
FROM vehicle_readouts JOIN specifications USING (vehicle_id)
WHERE split = 'test'
