WITH reports AS (
    SELECT * FROM drive_rows
    WHERE serial_number IS NOT NULL AND date IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY serial_number, date)
), calendar AS (
    SELECT
        serial_number, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM reports GROUP BY serial_number
)
SELECT
    serial_number, date,
    seq IS NOT NULL AS reported,
    (date - max(date) FILTER (seq IS NOT NULL) OVER so_far)::INT AS days_since_report,
    last_value(COLUMNS('^smart_.*') IGNORE NULLS) OVER so_far AS "\0"
FROM calendar LEFT JOIN reports USING (serial_number, date)
WINDOW so_far AS (PARTITION BY serial_number ORDER BY date ROWS UNBOUNDED PRECEDING)
