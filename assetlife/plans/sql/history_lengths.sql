WITH lengths AS (
    SELECT 'vehicle' AS fleet, split, count(*) AS history_length
    FROM vehicle_readouts WHERE vehicle_id IS NOT NULL GROUP BY split, vehicle_id
    UNION ALL
    SELECT 'drive', split, count(*)
    FROM drive_readouts WHERE serial_number IS NOT NULL GROUP BY split, serial_number
)
SELECT
    fleet, split, history_length,
    count(*) AS assets,
    history_length = max(history_length) OVER (PARTITION BY fleet, split) AS longest
FROM lengths GROUP BY fleet, split, history_length
