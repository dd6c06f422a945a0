-- Training readouts of drives, with their latest training failure, days to it and class.
WITH failures AS (
    SELECT serial_number, max(date) AS failure_date
    FROM drive_rows WHERE split = 'train' AND failure = 1 GROUP BY ALL
)
SELECT
    *,
    (failure_date - date)::INT AS days_to_failure,
    CASE WHEN days_to_failure <= 10 THEN 2 WHEN days_to_failure <= 20 THEN 1 ELSE 0 END AS label
FROM drive_rows LEFT JOIN failures USING (serial_number)
WHERE split = 'train'
