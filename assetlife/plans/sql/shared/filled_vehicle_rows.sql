-- Vehicle readouts with gaps filled by the last known value, or else by the training mean.
SELECT
    seq, vehicle_id, time_step,
    coalesce(
        COLUMNS('^sensor_.*'),
        CASE WHEN vehicle_id IS NOT NULL
            THEN last_value(COLUMNS('^sensor_.*') IGNORE NULLS) OVER so_far
        END,
        avg(COLUMNS('^sensor_.*')) FILTER (split = 'train') OVER ()
    ) AS "\0"
FROM vehicle_rows
WINDOW so_far AS (
    PARTITION BY vehicle_id ORDER BY time_step NULLS LAST, seq ROWS UNBOUNDED PRECEDING
)
