WITH arrivals AS (
    SELECT *, row_number() OVER (ORDER BY seq DESC) <= ceil(count(*) OVER () / 10) AS is_new
    FROM vehicle_rows WHERE vehicle_id IS NOT NULL
), affected AS (
    SELECT seq, vehicle_id, CASE WHEN is_new THEN 'inserted' ELSE 'updated' END AS action
    FROM arrivals
    QUALIFY bool_or(is_new) OVER (
        PARTITION BY vehicle_id ORDER BY time_step NULLS LAST, seq ROWS 4 PRECEDING
    )
)
SELECT * FROM affected JOIN vehicle_trends USING (seq)
