WITH labelled AS (
    SELECT 'vehicle' AS fleet, vehicle_id::VARCHAR AS asset, label FROM labelled_vehicle_rows
    UNION ALL
    SELECT 'drive', serial_number, label FROM labelled_drive_rows WHERE serial_number IS NOT NULL
)
SELECT
    fleet, label,
    count(*) AS readouts,
    count(DISTINCT asset) AS assets,
    count(*) / sum(count(*)) OVER (PARTITION BY fleet) AS share
FROM labelled GROUP BY fleet, label
