WITH trends AS (
    SELECT
        seq,
        avg(capacity_bytes::DOUBLE) OVER recent AS capacity_bytes_rolling_mean,
        stddev_samp(capacity_bytes::DOUBLE) OVER recent AS capacity_bytes_rolling_std,
        capacity_bytes::DOUBLE - lag(capacity_bytes) OVER history AS capacity_bytes_diff,
        avg(smart_1_normalized) OVER recent AS smart_1_normalized_rolling_mean,
        stddev_samp(smart_1_normalized) OVER recent AS smart_1_normalized_rolling_std,
        smart_1_normalized - lag(smart_1_normalized) OVER history AS smart_1_normalized_diff,
        avg(smart_1_raw) OVER recent AS smart_1_raw_rolling_mean,
        stddev_samp(smart_1_raw) OVER recent AS smart_1_raw_rolling_std,
        smart_1_raw - lag(smart_1_raw) OVER history AS smart_1_raw_diff,
        avg(smart_2_raw) OVER recent AS smart_2_raw_rolling_mean,
        stddev_samp(smart_2_raw) OVER recent AS smart_2_raw_rolling_std,
        smart_2_raw - lag(smart_2_raw) OVER history AS smart_2_raw_diff,
        avg(smart_5_raw) OVER recent AS smart_5_raw_rolling_mean,
        stddev_samp(smart_5_raw) OVER recent AS smart_5_raw_rolling_std,
        smart_5_raw - lag(smart_5_raw) OVER history AS smart_5_raw_diff
    FROM labelled_drive_rows
    WHERE serial_number IS NOT NULL
    WINDOW
        history AS (PARTITION BY serial_number ORDER BY date NULLS LAST, seq),
        recent AS (history ROWS 4 PRECEDING)
), latest AS (
    SELECT * FROM labelled_drive_rows
    QUALIFY row_number() OVER (
        PARTITION BY serial_number ORDER BY date DESC NULLS FIRST, seq DESC
    ) = 1
)
SELECT
    serial_number AS asset_id, date AS time, seq, model, capacity_bytes, failure,
    COLUMNS('^smart_.*(raw|normalized)$'), failure_date, days_to_failure,
    COLUMNS('_(rolling_mean|rolling_std|diff)$'), label
FROM latest LEFT JOIN trends USING (seq)
