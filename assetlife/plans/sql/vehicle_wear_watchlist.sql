WITH shifts AS (
    SELECT
        vehicle_id,
        sensor_167_hist_com AS latest_center,
        sensor_167_hist_com - lag(sensor_167_hist_com, 4) OVER history AS shift
    FROM load_centers
    WINDOW history AS (PARTITION BY vehicle_id ORDER BY time_step NULLS LAST, seq)
    QUALIFY lead(seq) OVER history IS NULL
)
SELECT
    spec_0,
    (row_number() OVER (PARTITION BY spec_0 ORDER BY shift DESC, vehicle_id))::INT AS place,
    vehicle_id, latest_center, shift
FROM shifts JOIN specifications USING (vehicle_id)
WHERE shift > 0
QUALIFY place <= 20
