SELECT * FROM drive_rows
WHERE serial_number IN (SELECT serial_number FROM drive_rows WHERE failure = 1)
