-- Drive readouts with every NaN and infinity turned into null.
SELECT
    seq, split, date, serial_number, model, capacity_bytes, failure,
    CASE WHEN isfinite(COLUMNS('^smart_.*')) THEN COLUMNS('^smart_.*') END AS "\0"
FROM drive_readouts
