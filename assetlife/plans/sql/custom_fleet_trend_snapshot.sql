WITH readouts AS (
    SELECT user_id, ts, event_id, CASE WHEN isfinite(value) THEN value END AS value FROM events
), numbered AS (
    SELECT
        *,
        CASE WHEN user_id IS NOT NULL THEN value END AS sensor,
        row_number() OVER (ORDER BY ts NULLS LAST, event_id, value NULLS LAST) AS place
    FROM readouts
)
SELECT
    user_id AS asset_id, ts AS time, event_id, value,
    avg(sensor) OVER recent AS value_rolling_mean,
    stddev_samp(sensor) OVER recent AS value_rolling_std,
    sensor - lag(sensor) OVER history AS value_diff
FROM numbered
WINDOW
    history AS (PARTITION BY user_id ORDER BY place),
    recent AS (history ROWS 4 PRECEDING)
QUALIFY lead(place) OVER history IS NULL
