WITH checks (table_name, key_name) AS (
    VALUES
        ('vehicle_readouts', 'vehicle_id'),
        ('vehicle_readouts', 'vehicle_id,time_step'),
        ('drive_readouts', 'serial_number'),
        ('drive_readouts', 'serial_number,date'),
        ('vehicle_specs', 'vehicle_id'),
        ('vehicle_outcomes', 'vehicle_id'),
        ('drive_ids', 'serial_number')
), sizes (table_name, key_name, size, incomplete) AS (
    SELECT 'vehicle_readouts', 'vehicle_id', count(*),
        vehicle_id IS NULL
    FROM vehicle_rows GROUP BY vehicle_id
    UNION ALL
    SELECT 'vehicle_readouts', 'vehicle_id,time_step', count(*),
        vehicle_id IS NULL OR time_step IS NULL
    FROM vehicle_rows GROUP BY vehicle_id, time_step
    UNION ALL
    SELECT 'drive_readouts', 'serial_number', count(*),
        serial_number IS NULL
    FROM drive_readouts GROUP BY serial_number
    UNION ALL
    SELECT 'drive_readouts', 'serial_number,date', count(*),
        serial_number IS NULL OR date IS NULL
    FROM drive_readouts GROUP BY serial_number, date
    UNION ALL
    SELECT 'vehicle_specs', 'vehicle_id', count(*),
        vehicle_id IS NULL
    FROM vehicle_specs GROUP BY vehicle_id
    UNION ALL
    SELECT 'vehicle_outcomes', 'vehicle_id', count(*),
        vehicle_id IS NULL
    FROM vehicle_outcomes GROUP BY vehicle_id
    UNION ALL
    SELECT 'drive_ids', 'serial_number', count(*),
        serial_number IS NULL
    FROM drive_ids GROUP BY serial_number
)
SELECT
    table_name, key_name,
    coalesce(sum(size), 0)::BIGINT AS row_count,
    coalesce(sum(size) FILTER (incomplete), 0)::BIGINT AS missing_key_rows,
    count(*) FILTER (NOT incomplete) AS distinct_keys,
    count(*) FILTER (NOT incomplete AND size > 1) AS repeated_keys,
    coalesce(max(size) FILTER (NOT incomplete), 0) AS max_rows,
    max_rows <= 1 AS is_unique
FROM checks LEFT JOIN sizes USING (table_name, key_name)
GROUP BY table_name, key_name
