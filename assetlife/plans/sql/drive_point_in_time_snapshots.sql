SELECT
    serial_number, date_trunc('week', date)::DATE AS week_start, date, seq, days_to_failure, label,
    avg(smart_5_raw) OVER recent AS smart_5_raw_rolling_mean,
    stddev_samp(smart_5_raw) OVER recent AS smart_5_raw_rolling_std,
    smart_5_raw - lag(smart_5_raw) OVER history AS smart_5_raw_diff,
    avg(smart_197_raw) OVER recent AS smart_197_raw_rolling_mean,
    stddev_samp(smart_197_raw) OVER recent AS smart_197_raw_rolling_std,
    smart_197_raw - lag(smart_197_raw) OVER history AS smart_197_raw_diff
FROM labelled_drive_rows
WHERE serial_number IS NOT NULL AND date IS NOT NULL AND coalesce(date < failure_date, true)
WINDOW
    history AS (PARTITION BY serial_number ORDER BY date, seq),
    recent AS (history ROWS 4 PRECEDING)
QUALIFY row_number() OVER (PARTITION BY serial_number, week_start ORDER BY date DESC, seq DESC) = 1
