SELECT seq, serial_number, date, failure_date, days_to_failure, label FROM horizon_samples
