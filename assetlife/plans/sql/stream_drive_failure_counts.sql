SELECT
    model,
    date_trunc('week', date)::DATE AS week_start,
    count(DISTINCT (serial_number, date)) AS drive_days,
    count(DISTINCT serial_number) FILTER (failure = 1) AS failed_drives
FROM drive_readouts WHERE serial_number IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
