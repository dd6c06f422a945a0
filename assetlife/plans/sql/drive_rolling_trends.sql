WITH trends AS (
    SELECT
        seq,
        avg(smart_1_raw) OVER recent AS smart_1_raw_rolling_mean,
        stddev_samp(smart_1_raw) OVER recent AS smart_1_raw_rolling_std,
        smart_1_raw - lag(smart_1_raw) OVER history AS smart_1_raw_diff,
        avg(smart_5_raw) OVER recent AS smart_5_raw_rolling_mean,
        stddev_samp(smart_5_raw) OVER recent AS smart_5_raw_rolling_std,
        smart_5_raw - lag(smart_5_raw) OVER history AS smart_5_raw_diff
    FROM drive_rows
    WHERE serial_number IS NOT NULL
    WINDOW
        history AS (PARTITION BY serial_number ORDER BY date NULLS LAST, seq),
        recent AS (history ROWS 6 PRECEDING)
)
SELECT seq, serial_number AS asset_id, date AS time, COLUMNS('_(rolling_mean|rolling_std|diff)$')
FROM drive_rows LEFT JOIN trends USING (seq)
