SELECT
    row_number() OVER (ORDER BY vehicle_id NULLS LAST, time_step NULLS LAST, seq) AS position,
    seq, vehicle_id, time_step
FROM vehicle_rows
