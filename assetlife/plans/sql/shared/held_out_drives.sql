-- The last readout of each drive in validation and in test.
SELECT * FROM drive_rows
WHERE split IN ('validation', 'test') AND serial_number IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY split, serial_number ORDER BY date DESC NULLS FIRST, seq DESC
) = 1
