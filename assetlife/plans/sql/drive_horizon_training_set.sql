SELECT seq, serial_number, date, model, capacity_bytes, COLUMNS('^smart_'), days_to_failure, label
FROM horizon_samples
