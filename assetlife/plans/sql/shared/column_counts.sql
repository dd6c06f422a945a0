-- Per fleet, split and readout column: its place and type, the rows and the present values.
WITH cells AS (
    SELECT 'vehicle' AS fleet, *
    FROM (SELECT split AS part, COLUMNS(*) IS NOT NULL FROM vehicle_rows)
        UNPIVOT (present FOR column_name IN (COLUMNS(* EXCLUDE (part))))
    UNION ALL
    SELECT 'drive', *
    FROM (SELECT split AS part, COLUMNS(*) IS NOT NULL FROM drive_rows)
        UNPIVOT (present FOR column_name IN (COLUMNS(* EXCLUDE (part))))
)
SELECT
    fleet, part AS split, column_name, position, data_type,
    count(*) AS row_count,
    count(*) FILTER (present) AS observed
FROM cells JOIN readout_columns USING (fleet, column_name)
GROUP BY ALL
