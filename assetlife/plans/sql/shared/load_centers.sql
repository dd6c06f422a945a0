-- The centre of mass of the load histogram of every vehicle readout.
WITH buckets AS (
    SELECT seq, vehicle_id, time_step, right(bucket, 1)::INT AS place, coalesce(weight, 0) AS weight
    FROM vehicle_rows UNPIVOT INCLUDE NULLS (weight FOR bucket IN (COLUMNS('^sensor_167_')))
)
SELECT
    seq, vehicle_id, time_step,
    CASE WHEN sum(weight) > 0 THEN sum(place * weight) / sum(weight) END AS sensor_167_hist_com
FROM buckets GROUP BY ALL
