-- The last readout of each vehicle over all splits.
SELECT * FROM vehicle_rows
QUALIFY row_number() OVER (
    PARTITION BY vehicle_id ORDER BY time_step DESC NULLS FIRST, seq DESC
) = 1
