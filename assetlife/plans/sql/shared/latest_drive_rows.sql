-- The last readout of each drive over all splits.
SELECT serial_number, date, seq, split, model, capacity_bytes, failure, COLUMNS('^smart_')
FROM drive_rows
QUALIFY row_number() OVER (PARTITION BY serial_number ORDER BY date DESC NULLS FIRST, seq DESC) = 1
