SELECT 'vehicle' AS fleet, split, vehicle_id::VARCHAR AS asset_id, 'no_specification' AS problem
FROM vehicle_readouts ANTI JOIN vehicle_specs USING (vehicle_id)
WHERE vehicle_id IS NOT NULL
UNION
SELECT 'vehicle', split, vehicle_id::VARCHAR, 'no_outcome'
FROM vehicle_readouts ANTI JOIN vehicle_outcomes USING (vehicle_id)
WHERE vehicle_id IS NOT NULL AND split = 'train'
UNION
SELECT 'vehicle', split, vehicle_id::VARCHAR, 'no_label'
FROM vehicle_readouts ANTI JOIN vehicle_labels USING (vehicle_id)
WHERE vehicle_id IS NOT NULL AND split = 'validation'
UNION
SELECT 'drive', split, serial_number, CASE WHEN count(id) = 0 THEN 'no_id' ELSE 'no_label' END
FROM held_out_drives LEFT JOIN drive_ids USING (serial_number) LEFT JOIN drive_labels USING (id)
GROUP BY split, serial_number HAVING count(label) = 0
