SELECT
    serial_number,
    max(date) AS failure_date,
    count(*) AS failure_rows,
    count(DISTINCT date) AS failure_days
FROM drive_readouts WHERE failure = 1 AND serial_number IS NOT NULL GROUP BY ALL
