WITH guesses AS (
    SELECT *, count(*) OVER (PARTITION BY model_name, id) AS copies
    FROM vehicle_submissions LEFT JOIN vehicle_labels ON id = vehicle_id
), counts AS (
    SELECT
        model_name,
        count(*) AS submitted,
        count(*) - count(id) AS null_ids,
        count(id) - count(vehicle_id) AS unknown_ids,
        count(*) FILTER (label IS NULL OR label NOT BETWEEN 0 AND 4) AS bad_labels,
        count(DISTINCT id) FILTER (copies > 1) AS repeated_ids,
        (SELECT count(*) FROM vehicle_labels) - count(DISTINCT vehicle_id) AS missing_ids
    FROM guesses GROUP BY model_name
)
SELECT *, null_ids + bad_labels + repeated_ids + missing_ids = 0 AS clean FROM counts
