WITH counts AS (
    SELECT horizon_days, label, count(*) AS samples, count(DISTINCT serial_number) AS drives
    FROM (SELECT *, unnest([15, 30, 60, 90]) AS horizon_days FROM labelled_drive_rows)
    WHERE days_to_failure BETWEEN 0 AND horizon_days
    GROUP BY ALL
)
SELECT *, sum(samples) OVER horizon / (count(*) OVER horizon * samples) AS weight
FROM counts
WINDOW horizon AS (PARTITION BY horizon_days)
