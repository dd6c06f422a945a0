-- The columns of both readout tables, with their place and type.
WITH described AS (
    SELECT 'vehicle' AS fleet, column_name, column_type, row_number() OVER () AS place
    FROM (DESCRIBE vehicle_readouts)
    UNION ALL
    SELECT 'drive', column_name, column_type, row_number() OVER () FROM (DESCRIBE drive_readouts)
)
SELECT
    fleet, column_name,
    place::INT AS position,
    CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
        ELSE lower(column_type)
    END AS data_type
FROM described
