-- The last readout of each vehicle in each split.
SELECT * FROM vehicle_rows
QUALIFY row_number() OVER (
    PARTITION BY split, vehicle_id ORDER BY time_step DESC NULLS FIRST, seq DESC
) = 1
