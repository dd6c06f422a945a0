WITH failures AS (
    SELECT serial_number, max(date) AS failure_date
    FROM drive_readouts WHERE failure = 1 GROUP BY ALL
)
SELECT
    seq, serial_number, date, failure_date,
    (failure_date - date)::INT AS days_to_failure,
    CASE WHEN days_to_failure <= 10 THEN 2 WHEN days_to_failure <= 20 THEN 1 ELSE 0 END AS label
FROM drive_readouts LEFT JOIN failures USING (serial_number)
